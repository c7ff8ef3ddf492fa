"""Initialize and truncate a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.operators.frames import union_all
from gablework.schema import TABLES, TableSpec
from gablework.session import map_concurrently
from gablework.sources.store import Store, ensure_working_copy


def create_and_import_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a store, import tables without validation, register SQL views and profile each column.

    Rerunning with the same ``output`` leaves the store unchanged.
    """
    store = Store.for_output(spark, output)
    store.create_tables()
    store.import_tables(Store(spark, data_dir))
    store.register_views()
    return union_all(_describe_columns(spark.table(spec.name), spec) for spec in TABLES)


def clear_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Truncate a working copy of the database. To truncate in place, use ``truncate_store``."""
    return truncate_store(ensure_working_copy(spark, data_dir, output))


def truncate_store(store: Store) -> DataFrame:
    """Truncate all five tables, children first, and return before and after stats for each.

    Schemas are preserved and IDs restart at 1. If interrupted, rerun to resume.
    """
    before_df = store.id_ranges().selectExpr("table_name", "row_count AS rows_before")
    store.truncate_tables()

    def describe_truncated_table(spec: TableSpec) -> DataFrame:
        return store.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{len(TABLES) - TABLES.index(spec)} AS clear_order",
            "count(*) AS rows_after",
            f"{len(store.columns_on_file(spec))} AS column_count",
            f"coalesce(max({spec.key}), 0) + 1 AS next_id",
        )

    report_df = before_df.join(
        union_all(map_concurrently(store.spark, describe_truncated_table, TABLES)),
        "table_name",
    )
    return report_df.select(
        "table_name",
        "clear_order",
        "rows_before",
        "rows_after",
        "column_count",
        "next_id",
    )


def _describe_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    stats_exprs = [
        f"struct('{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type, "
        f"count(*) AS row_count, count(*) - count({name}) AS null_count)"
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    stats_df = df.selectExpr(f"array({', '.join(stats_exprs)}) AS described")
    return stats_df.selectExpr(f"'{spec.name}' AS table_name", "inline(described)")
