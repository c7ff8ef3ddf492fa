"""Streaming ingestion of incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from gablework.operators.frames import union_all
from gablework.operators.id_set import IdSet
from gablework.operators.validation import validate
from gablework.plans.loading.ledger import OnError
from gablework.plans.loading.load import Load, ledger_table
from gablework.plans.loading.stored_keys import UniqueKeyIndex
from gablework.plans.maintenance.layout import compact_with_metadata
from gablework.schema import FAVORITES, INQUIRIES, USERS, TableSpec
from gablework.session import map_concurrently, run_concurrently
from gablework.sources.compaction import COMPACT_EVERY, compact_when_due
from gablework.sources.deliveries import read_delivery
from gablework.sources.scratch import materialize
from gablework.sources.store import Store, ensure_working_copy
from gablework.sources.table import Table, resolve_output_folder
from gablework.streaming.runtime import (
    build_batch_writer,
    run_available_now,
    deduplicate_across_batches,
    replay_as_stream,
    replay_in_order,
)

_INQUIRY_OUTCOME_EXPR = """
    CASE substring_index(broken_rules, ',', 1)
        WHEN '' THEN 'accepted'
        WHEN 'reference:user_id' THEN 'unknown_user'
        WHEN 'reference:property_id' THEN 'unknown_listing'
        WHEN 'reference:agent_id' THEN 'unknown_agent'
        ELSE 'invalid'
    END
"""
_SIGN_UP_OUTCOME_EXPR = """
    CASE outcome
        WHEN 'loaded' THEN 'accepted'
        WHEN 'bad' THEN 'invalid'
        ELSE concat(substring_index(reason, ':', -1), '_taken')
    END
"""


def build_load_writer(
    stream_df: DataFrame,
    store: Store,
    spec: TableSpec,
    parent_store: Store | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataStreamWriter:
    """Build a writer that appends to a table, skipping invalid rows and unique key violations.

    Each micro-batch runs as a separate load, so the table's ledger records every row's outcome.
    Duplicate ``seq`` values are ignored. The checkpoint is kept under the store's root. Each
    commit's keys are added to the sorted unique key index that later batches use for lookups,
    and small files are compacted every ``compact_every`` batches.
    """

    def load_batch(batch_df: DataFrame, label: str) -> None:
        ledger = ledger_table(store, spec)
        deduplicated_df = deduplicate_across_batches(batch_df, label, ledger)
        Load(store, spec, label).run(deduplicated_df, OnError.SKIP_ROW, parent_store)
        map_concurrently(
            store.spark,
            lambda key: UniqueKeyIndex(store, spec, key).refresh(),
            spec.unique_keys,
        )
        if ledger.version() % compact_every == 0:
            compact_with_metadata(store, spec)

    return build_batch_writer(
        stream_df, f"{store.root}/_checkpoints/{spec.name}", load_batch
    )


def validate_inquiry_stream(
    stream_df: DataFrame, parent_store: Store, output: str
) -> DataStreamWriter:
    """Route each incoming inquiry exactly once to ``output``/accepted or ``output``/quarantine.

    User and listing ids are snapshotted once, when this function is called.
    """
    accepted_table, quarantine_table = _get_validation_tables(
        parent_store.spark, output
    )
    current_ids = parent_store.parent_ids(INQUIRIES.enforced_keys)
    parent_ids = {
        spec: IdSet(materialize(ids.bitmaps)) for spec, ids in current_ids.items()
    }

    def validate_batch(batch_df: DataFrame, label: str) -> None:
        deduplicated_df = deduplicate_across_batches(
            batch_df, label, accepted_table, quarantine_table
        )
        results_df = validate(deduplicated_df, INQUIRIES, parent_ids)
        results_df = materialize(
            results_df.selectExpr("seq", f"{_INQUIRY_OUTCOME_EXPR} AS outcome")
        )
        validated_df = deduplicated_df.join(results_df, "seq")
        run_concurrently(
            parent_store.spark,
            lambda: accepted_table.append(
                validated_df.filter("outcome = 'accepted'"), label
            ),
            lambda: quarantine_table.append(
                validated_df.filter("outcome <> 'accepted'"), label
            ),
        )
        map_concurrently(
            parent_store.spark, compact_when_due, (accepted_table, quarantine_table)
        )

    return build_batch_writer(stream_df, f"{output}/checkpoint", validate_batch)


def stream_load_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream incoming sign-ups in order into a copy of users and return each row's outcome."""
    store = ensure_working_copy(spark, data_dir, output, [USERS])
    replay_in_order(
        read_delivery(spark, data_dir, USERS),
        f"{store.root}/_landing/{USERS.name}",
        lambda stream_df: build_load_writer(stream_df, store, USERS),
    )
    ledger_df = ledger_table(store, USERS).read()
    return ledger_df.selectExpr(
        "seq", f"{_SIGN_UP_OUTCOME_EXPR} AS outcome", "row_id AS user_id"
    )


def stream_load_favorites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream incoming favorites into a copy of the table and return the newly inserted pairs."""
    store = ensure_working_copy(spark, data_dir, output, [FAVORITES])
    incoming_df = read_delivery(spark, data_dir, FAVORITES)
    stream_df = replay_as_stream(incoming_df, f"{store.root}/_landing/{FAVORITES.name}")
    run_available_now(build_load_writer(stream_df, store, FAVORITES))
    return store.table(FAVORITES).read_labelled("stream-")


def stream_load_inquiries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream incoming inquiries through validation and return each row's outcome."""
    output = resolve_output_folder(spark, output, "screened-inquiries")
    stream_df = replay_as_stream(
        read_delivery(spark, data_dir, INQUIRIES), f"{output}/landing"
    )
    run_available_now(
        validate_inquiry_stream(stream_df, Store(spark, data_dir), output)
    )
    validated_df = union_all(
        table.read() for table in _get_validation_tables(spark, output)
    )
    return validated_df.select("seq", "user_id", "property_id", "inquiry_at", "outcome")


def _get_validation_tables(spark: SparkSession, output: str) -> list[Table]:
    schema = INQUIRIES.delivery_schema.add("outcome", StringType())
    return [
        Table(spark, f"{output}/{name}", schema) for name in ("accepted", "quarantine")
    ]
