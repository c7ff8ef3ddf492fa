"""Manage a store's file layout: table partitioning and small-file compaction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gablework.operators.frames import aggregate_by, union_all
from gablework.plans.loading.load import get_load_metadata_tables
from gablework.plans.loading.stored_keys import UniqueKeyIndex
from gablework.schema import (
    FAVORITES,
    INQUIRIES,
    DEPENDENCY_LEVELS,
    LISTINGS,
    TABLES,
    TableSpec,
)
from gablework.session import map_concurrently
from gablework.sources.compaction import (
    TARGET_FILE_BYTES,
    FileStats,
    compact,
    get_folder_stats,
)
from gablework.sources.division import PartitionSpec
from gablework.sources.scratch import materialize
from gablework.sources.store import Store
from gablework.sources.table import Table

# Partitioning scheme suited to the standard reports.
BY_STATUS_AND_MONTH = {
    LISTINGS: PartitionSpec("status", "value"),
    FAVORITES: PartitionSpec("created_at", "month"),
    INQUIRIES: PartitionSpec("inquiry_at", "month"),
}


def partition_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    divisions: Mapping[TableSpec, PartitionSpec] = BY_STATUS_AND_MONTH,
) -> DataFrame:
    """Copy the database, partitioned by status and month by default, and return partition stats."""
    target = Store.for_output(spark, output)
    partition_tables(Store(spark, data_dir), target, divisions)
    return describe_partitions(target)


def partition_tables(
    source: Store,
    target: Store,
    divisions: Mapping[TableSpec, PartitionSpec] = BY_STATUS_AND_MONTH,
) -> None:
    """Overwrite each ``target`` table from ``source`` in a single commit, without validation.

    Source and target may be the same store. Tables missing from ``divisions`` are unpartitioned.
    Later writes use the same partitioning, even after the tables are truncated.
    """
    for spec, partition_spec in divisions.items():
        column = (
            spec.column(partition_spec.column)
            if partition_spec.column in spec.names
            else None
        )
        if not (
            column and (column.is_time if partition_spec.is_by_time else column.is_text)
        ):
            raise ValueError(f"Table {spec.name} can't be divided by {partition_spec}.")

    def copy_table(spec: TableSpec) -> None:
        target.table(spec).replace_divided(source.read(spec), divisions.get(spec))

    for level in DEPENDENCY_LEVELS:
        map_concurrently(target.spark, copy_table, level)


def describe_partitions(store: Store) -> DataFrame:
    """Return the row count, ID range, time range and text bytes of each non-empty partition."""

    def compute_partition_stats(spec: TableSpec) -> DataFrame:
        partition_spec = store.table(spec).division()
        time_expr = spec.time or "CAST(NULL AS TIMESTAMP_NTZ)"
        name_expr = (
            partition_spec.name_of(partition_spec.column) if partition_spec else "'all'"
        )
        return aggregate_by(
            store.read(spec),
            [f"'{spec.name}' AS table_name", f"{name_expr} AS partition_name"],
            "count(*) AS row_count",
            f"min({spec.key}) AS min_id",
            f"max({spec.key}) AS max_id",
            f"min({time_expr}) AS first_at",
            f"max({time_expr}) AS last_at",
            f"{_text_bytes_expr(spec)} AS text_bytes",
        )

    return union_all(map(compute_partition_stats, TABLES))


def compact_tables(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact small files in all five tables in place, preserving rows and load history.

    Partitions are compacted separately, and already compact data is skipped. If interrupted, rerun
    to resume. Files written by this process are deleted once their replacements are committed,
    invalidating DataFrames read from them. Other files are left in ``Table.superseded_paths``.
    """

    def compact_and_clean_up(spec: TableSpec) -> None:
        for table in compact_with_metadata(store, spec, target_bytes):
            table.free_own_superseded()

    map_concurrently(store.spark, compact_and_clean_up, TABLES)


def compact_with_metadata(
    store: Store, spec: TableSpec, target_bytes: int = TARGET_FILE_BYTES
) -> list[Table]:
    """Compact a table and its load metadata tables, and return all of them."""
    for key_index in (UniqueKeyIndex(store, spec, key) for key in spec.unique_keys):
        if key_index.sorted_copy().exists():
            key_index.refresh()
    tables = [store.table(spec), *get_load_metadata_tables(store, spec)]
    map_concurrently(store.spark, lambda table: compact(table, target_bytes), tables)
    return tables


def compute_table_stats(store: Store) -> DataFrame:
    """Snapshot each table's row count, file count, file bytes, maximum ID and text bytes."""

    def compute_stats(spec: TableSpec) -> DataFrame:
        file_stats = sum(get_folder_stats(store.table(spec)).values(), FileStats())
        return store.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            f"{file_stats.n_files}L AS file_count",
            f"{file_stats.n_bytes}L AS file_bytes",
            f"max({spec.key}) AS max_id",
            f"{_text_bytes_expr(spec)} AS text_bytes",
        )

    return materialize(union_all(map_concurrently(store.spark, compute_stats, TABLES)))


def build_compaction_report(before_df: DataFrame, store: Store) -> DataFrame:
    """Join current table stats with earlier row and file counts from ``compute_table_stats``."""
    baseline_df = before_df.selectExpr(
        "table_name", "row_count AS rows_before", "file_count AS files_before"
    )
    column_renames = {
        "row_count": "rows_after",
        "file_count": "files_after",
        "file_bytes": "bytes_after",
    }
    return baseline_df.join(
        compute_table_stats(store).withColumnsRenamed(column_renames), "table_name"
    )


def _text_bytes_expr(spec: TableSpec) -> str:
    size_exprs = [
        f"coalesce(sum(octet_length({c.name})), 0L)" for c in spec.columns if c.is_text
    ]
    return " + ".join(size_exprs) or "0L"
