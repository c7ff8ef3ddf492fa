"""Archive expired rows from the live database while preserving referential integrity.

Child tables are processed first, so only retained child rows can block a parent from being
archived. Only folders with deleted rows are rewritten, so in a store partitioned by status and
month, open listings and later months are left untouched.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.id_set import IdSet
from gablework.schema import (
    FAVORITES,
    IMAGES,
    INQUIRIES,
    LISTINGS,
    TABLES,
    USERS,
    TableSpec,
)
from gablework.session import map_concurrently
from gablework.sources.division import Before, OneOf
from gablework.sources.revision import (
    Selection,
    delete_and_insert,
    filter_matching_rows,
)
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.store import Store, ensure_working_copy
from gablework.sources.table import resolve_output_folder

# Six months before the export timestamp.
DEFAULT_CUTOFF = datetime(2023, 8, 15, 12)


def archive_old_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Archive expired rows from a copy of the database and report each as ``archived`` or ``held``.

    Writes to ``output``/store and ``output``/archive. To archive in place, use ``archive_store``.
    """
    output = resolve_output_folder(spark, output, "archiving")
    store = ensure_working_copy(spark, data_dir, f"{output}/store")
    archive = Store(spark, f"{output}/archive")
    archive_store(store, archive, cutoff)
    return build_archive_report(store, archive, cutoff)


def archive_store(store: Store, archive: Store, cutoff: datetime) -> None:
    """Append expired rows to ``archive`` unchanged and delete them from ``store``.

    Users, favorites, inquiries and sold listings dated before ``cutoff`` are expired; images are
    archived with their listing. A user or listing is retained while any remaining row references it.
    Later loads never reuse an archived ID. If interrupted, rerun before any other write to the store.
    """
    if store.root.rstrip("/") == archive.root.rstrip("/"):
        raise ValueError(f"The store in {store.root} can't be its own archive.")

    def archive_rows(spec: TableSpec, df: DataFrame, selection: Selection) -> None:
        if not df.isEmpty():
            label = f"archived-{uuid.uuid4().hex}"
            store.retire_ids(spec, label)
            archive.table(spec).append(df, label)
            delete_and_insert(store.table(spec), selection, label=label)

    def archive_expired(spec: TableSpec) -> None:
        archive_rows(
            spec,
            _read_expired_rows(store, spec, cutoff),
            Before(spec.time, cutoff).on_rows,
        )

    def archive_unreferenced(parent: TableSpec, *cascade_specs: TableSpec) -> None:
        expired_ids_df = _read_expired_rows(store, parent, cutoff).select(parent.key)
        flagged_df = IdSet.of(_find_parent_references(store, parent), parent.key).mark(
            expired_ids_df, parent.key, "is_held"
        )
        unreferenced_ids_df = materialize(
            flagged_df.filter("NOT is_held").select(parent.key)
        )
        for spec in (*cascade_specs, parent):
            archive_rows(
                spec,
                filter_matching_rows(store.read(spec), unreferenced_ids_df),
                unreferenced_ids_df,
            )

    archive.create_tables()
    with scratch_scope(store.spark):
        for spec in reversed(TABLES):
            _recover_interrupted_archive(store, archive, spec)
        map_concurrently(store.spark, archive_expired, (INQUIRIES, FAVORITES))
        archive_unreferenced(LISTINGS, IMAGES)
        archive_unreferenced(USERS)


def build_archive_report(store: Store, archive: Store, cutoff: datetime) -> DataFrame:
    """Report every ``archived`` row and every expired but ``held`` row, with its reference count."""

    def select_outcome(
        df: DataFrame, spec: TableSpec, outcome: str, ref_count_expr: str
    ) -> DataFrame:
        id_exprs = [f"'{spec.name}' AS table_name", f"{spec.key} AS row_id"]
        return df.selectExpr(
            *id_exprs, f"'{outcome}' AS outcome", f"{ref_count_expr} AS held_by"
        )

    outcome_dfs = [
        select_outcome(archive.read(spec), spec, "archived", "0L") for spec in TABLES
    ]
    for spec in (USERS, LISTINGS):
        ref_counts_df = aggregate_by(
            _find_parent_references(store, spec), [spec.key], "count(*) AS holders"
        )
        expired_df = _read_expired_rows(store, spec, cutoff)
        outcome_dfs.append(
            select_outcome(
                expired_df.join(ref_counts_df, spec.key), spec, "held", "holders"
            )
        )
    return union_all(outcome_dfs)


def _read_expired_rows(store: Store, spec: TableSpec, cutoff: datetime) -> DataFrame:
    cutoff_filter = Before(spec.time, cutoff)
    if spec is LISTINGS:
        return store.read(spec, OneOf("status", ("sold",))).filter(
            cutoff_filter.on_rows
        )
    return store.read(spec, cutoff_filter)


def _find_parent_references(store: Store, parent: TableSpec) -> DataFrame:
    """Return each parent ID once per referencing row, even if it appears in multiple columns."""
    reference_dfs = []
    for spec in (LISTINGS, FAVORITES, INQUIRIES):
        if columns := [key.column for key in spec.foreign_keys if key.parent is parent]:
            parent_id_expr = (
                f"explode(array_distinct(array({', '.join(columns)}))) AS {parent.key}"
            )
            reference_dfs.append(store.read(spec).selectExpr(parent_id_expr).dropna())
    return union_all(reference_dfs)


def _recover_interrupted_archive(store: Store, archive: Store, spec: TableSpec) -> None:
    """Delete the rows archived by the last run if it stopped between its append and delete commits."""
    live_table = store.table(spec)
    archive_table = archive.table(spec)
    label = store.retired_ids(spec).last_label()
    if label and archive_table.has_commit(label) and not live_table.has_commit(label):
        delete_and_insert(
            live_table, archive_table.read_commit(label).select(spec.key), label=label
        )
