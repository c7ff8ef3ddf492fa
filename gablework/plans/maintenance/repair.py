"""Run all key repairs in a single job so that each table is read and written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gablework.operators.frames import aggregate_by, union_all
from gablework.plans.maintenance.accounts import (
    build_account_merge_map,
    apply_account_merges,
)
from gablework.plans.maintenance.renumber import renumber_images
from gablework.plans.quality.audit import find_violations
from gablework.schema import IMAGES, DEPENDENCY_LEVELS, TableSpec
from gablework.session import map_concurrently
from gablework.sources.scratch import scratch_scope
from gablework.sources.store import Store
from gablework.sources.table import publish


def repair_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a store with accounts merged, orphans removed and images renumbered, then audit it.

    Nulls are filled in columns with a constant default, such as listing status. Issues that need
    manual review are left unchanged and counted in ``violations_left``: other row-level rule
    violations, and blank names shared by multiple accounts.
    """
    source = Store(spark, data_dir)
    target = Store.for_output(spark, output)
    before_df = source.id_ranges().selectExpr("table_name", "row_count AS rows_before")

    def repair_table(spec: TableSpec) -> None:
        source_df = source.read(spec)
        df = _remove_orphans(
            apply_account_merges(source_df, spec, merge_map_df), source_df, spec, target
        )
        if defaults := {
            c.name: c.default for c in spec.columns if c.default is not None
        }:
            df = df.fillna(defaults)
        if spec is IMAGES:
            df = renumber_images(df, skewed_like=source_df)
        target.table(spec).replace(df)

    with scratch_scope(spark):
        merge_map_df = publish(
            build_account_merge_map(spark, data_dir), f"{target.root}/_merged_accounts"
        )
        for level in DEPENDENCY_LEVELS:
            map_concurrently(spark, repair_table, level)

    return aggregate_by(
        union_all(
            [
                before_df,
                target.id_ranges(),
                find_violations(target, all_foreign_keys=True),
            ]
        ),
        ["table_name"],
        "max(rows_before) AS rows_before",
        "max(row_count) AS rows_after",
        "count(rule) AS violations_left",
    )


def _remove_orphans(
    df: DataFrame, source_df: DataFrame, spec: TableSpec, target: Store
) -> DataFrame:
    """Drop rows whose required parent is not in ``target``; null out orphaned optional foreign keys."""
    parent_ids = target.parent_ids(spec.foreign_keys)
    for key in spec.foreign_keys:
        ids = parent_ids[key.parent]
        if spec.column(key.column).required:
            df = ids.keep(df, key.column, skewed_like=source_df)
        else:
            df = ids.mark(df, key.column, "is_known", skewed_like=source_df)
            df = df.withColumn(key.column, expr(f"IF(is_known, {key.column}, NULL)"))
    return df.select(*spec.names)
