"""Determine the load outcome of each source row before writing to the target table.

Results are recorded in the ledger, a narrow table with one row per ``seq``. ``outcome`` is one of:

- ``loaded``: the row is accepted and assigned a ``row_id``;
- ``bad``: the row violates the validation rules or foreign keys listed in ``reason``;
- ``skipped``: the row is valid, but duplicates the unique key in ``reason`` or its batch is rejected.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from gablework.functions.rules import comparison_keys
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.numbering import number_rows
from gablework.operators.sizing import materialize_for_stats
from gablework.operators.skew import lookup_join
from gablework.operators.unique_keys import (
    deduplicate_by_keys,
    find_duplicate_candidates,
)
from gablework.operators.validation import IS_CLEAN, validate
from gablework.plans.loading.stored_keys import UniqueKeyIndex
from gablework.schema import TableSpec
from gablework.session import map_concurrently, run_concurrently
from gablework.sources.scratch import materialize
from gablework.sources.store import Store

LEDGER_SCHEMA = (
    StructType()
    .add("seq", LongType())
    .add("batch_id", LongType())
    .add("outcome", StringType())
    .add("reason", StringType())
    .add("row_id", LongType())
)


class OnError(Enum):
    """Error policy for a row that can't be loaded. Each value describes what else is rejected."""

    SKIP_ROW = "nothing"
    REFUSE_BATCH = "the row's batch"
    FAIL = "the whole delivery"


class LoadRejectedError(ValueError):
    """Raised under ``OnError.FAIL`` when a delivery contains a row that can't be loaded."""


def build_ledger(
    source_rows: DataFrame,
    spec: TableSpec,
    store: Store,
    parent_store: Store,
    on_error: OnError,
    seq_is_id: bool = False,
) -> DataFrame:
    """Build the ledger for ``source_rows`` as if inserting them one at a time in ``seq`` order.

    If ``seq_is_id`` is set, ``seq`` contains unique source IDs, which are preserved as ``row_id``.
    """
    if on_error is OnError.REFUSE_BATCH and spec.unique_keys:
        raise ValueError(
            f"{spec.name} has unique keys, so its batches depend on one another."
        )
    if seq_is_id and on_error is not OnError.SKIP_ROW:
        raise ValueError("Rows that keep their ids can only be skipped one by one.")

    def validate_source_rows() -> DataFrame:
        parent_ids = parent_store.parent_ids(spec.enforced_keys)
        keys = comparison_keys(spec, spec.unique_keys)
        rows = validate(source_rows, spec, parent_ids, keys, has_copies=not seq_is_id)
        return materialize(_flag_existing_keys(rows, source_rows, spec, store))

    validated_rows, first_id = run_concurrently(
        store.spark, validate_source_rows, lambda: store.next_id(spec)
    )
    if seq_is_id:
        return _build_ledger_with_source_ids(validated_rows, spec)
    if on_error is OnError.REFUSE_BATCH:
        accepted_rows = _filter_valid_batches(validated_rows)
        skip_reason_expr = "'batch_refused'"
    elif spec.unique_keys:
        accepted_rows, validated_rows, skip_reason_expr = _resolve_key_conflicts(
            validated_rows, spec
        )
    else:
        accepted_rows = validated_rows.filter(IS_CLEAN)
        skip_reason_expr = "NULL"

    assigned_ids = number_rows(
        accepted_rows.select("seq"), ["seq"], "row_id", start=first_id
    )
    ledger = validated_rows.join(assigned_ids, "seq", "left").selectExpr(
        "seq",
        "batch_id",
        f"IF(row_id IS NOT NULL, 'loaded', IF({IS_CLEAN}, 'skipped', 'bad')) AS outcome",
        f"IF(row_id IS NOT NULL, NULL, IF({IS_CLEAN}, {skip_reason_expr}, broken_rules)) AS reason",
        "row_id",
    )
    if on_error is OnError.FAIL and (
        row := ledger.filter("row_id IS NULL").orderBy("seq").first()
    ):
        raise LoadRejectedError(
            f"No {spec.name} were loaded: seq {row.seq} breaks {row.reason}."
        )
    return ledger


def summarize_batches(ledger: DataFrame) -> DataFrame:
    """Aggregate a ledger by batch, including the violations of each batch's first invalid row."""
    return aggregate_by(
        ledger,
        ["batch_id"],
        "count(*) AS offered_rows",
        "count_if(outcome = 'bad') AS bad_rows",
        "count(row_id) AS loaded_rows",
        "min(row_id) AS first_id",
        "max(row_id) AS last_id",
        "min_by(reason, seq) FILTER (WHERE outcome = 'bad') AS broken_rules",
    )


def _flag_existing_keys(
    rows: DataFrame, source_rows: DataFrame, spec: TableSpec, store: Store
) -> DataFrame:
    """Add ``stored_<key>`` per unique key: true if the value exists in the table, otherwise null."""
    indexes = [UniqueKeyIndex(store, spec, key) for key in spec.unique_keys]
    for index, existing_keys in zip(
        indexes,
        map_concurrently(store.spark, lambda idx: idx.among(source_rows), indexes),
    ):
        flagged_keys = existing_keys.selectExpr("*", f"true AS stored_{index.key.name}")
        rows = lookup_join(
            rows, flagged_keys, index.key.columns, "left", index.values_of(source_rows)
        )
    return rows


def _filter_valid_batches(validated_rows: DataFrame) -> DataFrame:
    rejected_batches = materialize_for_stats(
        validated_rows.filter(f"NOT {IS_CLEAN}").select("batch_id").distinct()
    )
    return lookup_join(
        validated_rows.select("seq", "batch_id"),
        rejected_batches,
        ["batch_id"],
        "left_anti",
    )


def _resolve_key_conflicts(
    validated_rows: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame, str]:
    """Deduplicate rows on the table's unique keys.

    Return the accepted rows, all rows annotated with conflict details, and a SQL expression that
    names a skipped row's first conflicting key.
    """
    candidates = validated_rows.filter(f"{IS_CLEAN} AND {_is_new_expr(spec)}")
    accepted_rows = deduplicate_by_keys(
        candidates, [key.columns for key in spec.unique_keys], "seq"
    )

    *earlier_keys, last_key = spec.unique_keys
    annotated_rows = validated_rows
    reason_expr = f"'unique:{last_key.name}'"
    for key in reversed(earlier_keys):
        accepted_keys = accepted_rows.selectExpr(
            *key.columns, f"seq AS holder_{key.name}"
        )
        annotated_rows = lookup_join(
            annotated_rows,
            accepted_keys,
            key.columns,
            "left",
            skewed_like=validated_rows,
        )
        conflict_expr = f"stored_{key.name} OR holder_{key.name} < seq"
        reason_expr = f"IF({conflict_expr}, 'unique:{key.name}', {reason_expr})"
    return accepted_rows, annotated_rows, reason_expr


def _build_ledger_with_source_ids(
    validated_rows: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build a ledger using ``seq`` as the ID. Only rows with potential key conflicts are joined."""
    rows = validated_rows.selectExpr("seq", "batch_id", "broken_rules")
    if spec.unique_keys:
        valid_rows = validated_rows.filter(IS_CLEAN)
        keys = [key.columns for key in spec.unique_keys]
        duplicate_candidates = find_duplicate_candidates(
            valid_rows.filter(_is_new_expr(spec)), keys
        )
        conflict_candidates = materialize(
            union_all(
                [duplicate_candidates, valid_rows.filter(f"NOT ({_is_new_expr(spec)})")]
            )
        )
        accepted_rows, annotated_rows, reason_expr = _resolve_key_conflicts(
            conflict_candidates, spec
        )
        skipped_rows = annotated_rows.join(
            accepted_rows.select("seq"), "seq", "left_anti"
        )
        skipped_rows = materialize(
            skipped_rows.selectExpr("seq", f"{reason_expr} AS taken")
        )
        rows = rows.join(skipped_rows, "seq", "left")
    else:
        rows = rows.selectExpr("*", "string(NULL) AS taken")
    return rows.selectExpr(
        "seq",
        "batch_id",
        f"IF({IS_CLEAN}, IF(taken IS NULL, 'loaded', 'skipped'), 'bad') AS outcome",
        f"IF({IS_CLEAN}, taken, broken_rules) AS reason",
        f"IF({IS_CLEAN} AND taken IS NULL, seq, NULL) AS row_id",
    )


def _is_new_expr(spec: TableSpec) -> str:
    return " AND ".join(f"stored_{key.name} IS NULL" for key in spec.unique_keys)
