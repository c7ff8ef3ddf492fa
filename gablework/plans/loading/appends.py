"""Load the deliveries in ``data_dir`` into the store at ``output``.

A new store is initialized with a copy of the tables in ``data_dir``, which are never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import EXPORT_TIME
from gablework.functions.text import literal
from gablework.operators.defaults import with_defaults
from gablework.operators.frames import union_all
from gablework.operators.numbering import number_rows
from gablework.plans.loading.ledger import OnError, summarize_batches
from gablework.plans.loading.load import Load, load_store
from gablework.schema import FAVORITES, IMAGES, INQUIRIES, LISTINGS, USERS, TableSpec
from gablework.session import run_concurrently
from gablework.sources.deliveries import (
    fingerprint_delivery,
    read_delivery,
    read_delivery_with_defaults,
)
from gablework.sources.store import Store, ensure_working_copy


def load_all_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    incoming: str | None = None,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Load all five deliveries in dependency order and return reconciliation counts per table.

    Deliveries are read from ``incoming``, which defaults to ``data_dir``.
    """
    store = ensure_working_copy(spark, data_dir, output)
    return union_all(
        store.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"count(*) - count_if({spec.key} >= {literal(counts.first_id)}) AS rows_before",
            f"{literal(counts.offered_rows)} AS offered_rows",
            f"{literal(counts.bad_rows)} AS bad_rows",
            f"{literal(counts.skipped_rows)} AS skipped_rows",
            f"{literal(counts.loaded_rows)} AS loaded_rows",
            "count(*) AS rows_after",
            f"max({spec.key}) AS max_id",
        )
        for spec, counts in load_store(store, incoming or data_dir, now).items()
    )


def load_users_skip_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append users, skipping invalid rows and duplicate usernames or emails."""
    return _run_load(spark, data_dir, output, USERS).loaded()


def load_listings_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append listings, rejecting any batch that contains an invalid row."""
    return _run_load(spark, data_dir, output, LISTINGS).loaded()


def load_images_skip_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append images, skipping invalid rows and duplicate positions or URLs within a listing."""
    return _run_load(spark, data_dir, output, IMAGES).loaded()


def load_favorites_skip_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append favorites, skipping incomplete rows and duplicate user-listing pairs."""
    return _run_load(spark, data_dir, output, FAVORITES).loaded()


def load_inquiries_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append inquiries, rejecting any batch with an invalid row, and return a per-batch summary."""
    return summarize_batches(
        _run_load(spark, data_dir, output, INQUIRIES).ledger()
    ).drop("broken_rules")


def load_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    commits: int = 3,
    stop_after: int = 1,
) -> DataFrame:
    """Append valid inquiries in multiple commits, stopping partway and then resuming.

    This exercises load recovery: inquiries have no natural key to deduplicate on, so the second
    run must determine where to resume from the store's state alone.
    """
    load, source_rows = _prepare_load(spark, data_dir, output, INQUIRIES)
    parent_store = Store(spark, data_dir)
    load.run(source_rows, OnError.SKIP_ROW, parent_store, commits, stop_after)
    load.run(source_rows, OnError.SKIP_ROW, parent_store, commits)
    return load.loaded()


def assign_ids(
    spark: SparkSession, data_dir: str, spec: TableSpec = INQUIRIES
) -> DataFrame:
    """Assign consecutive IDs to source rows in ``seq`` order, starting at the table's next ID."""
    sequence_numbers = read_delivery(spark, data_dir, spec).select("seq").distinct()
    return number_rows(
        sequence_numbers, ["seq"], spec.key, start=Store(spark, data_dir).next_id(spec)
    )


def apply_defaults(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec = LISTINGS,
    omitted: Sequence[str] = (),
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Apply the declared column defaults to source rows, preserving explicit nulls.

    Defaults fill columns missing from a file and replace any values in the ``omitted`` columns.
    """
    source_rows = read_delivery_with_defaults(spark, data_dir, spec, now).drop(*omitted)
    return with_defaults(source_rows, spec, now).distinct()


def _prepare_load(
    spark: SparkSession, data_dir: str, output: str | None, spec: TableSpec
) -> tuple[Load, DataFrame]:
    store, source_rows, label = run_concurrently(
        spark,
        lambda: ensure_working_copy(spark, data_dir, output, [spec]),
        lambda: read_delivery_with_defaults(spark, data_dir, spec, EXPORT_TIME),
        lambda: fingerprint_delivery(spark, data_dir, spec),
    )
    return Load(store, spec, label), source_rows


def _run_load(
    spark: SparkSession, data_dir: str, output: str | None, spec: TableSpec
) -> Load:
    load, source_rows = _prepare_load(spark, data_dir, output, spec)
    load.run(source_rows, parents=Store(spark, data_dir))
    return load
