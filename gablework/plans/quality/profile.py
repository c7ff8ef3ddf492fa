"""Lightweight table profiling that uses fixed-size sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gablework.functions.sketches import distinct_sketch
from gablework.functions.text import collation_key
from gablework.operators.frames import alias_expressions, aggregate_by, union_all
from gablework.schema import TABLES, TableSpec
from gablework.sources.store import read_table


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in one scan per table: null count, max byte length and distinct count.

    Only the distinct count is approximate. It compares text by collation key.
    """
    return union_all(
        _profile_table(read_table(spark, data_dir, spec), spec) for spec in TABLES
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the ids that account for at least ``share`` of a foreign key column's non-null rows.

    The first pass builds a frequent-items sketch per column, with no false negatives. The second
    counts only those candidates, so the counts are exact and no table is shuffled.
    """
    key_dfs, candidates = [], []
    for spec in TABLES:
        for key in spec.foreign_keys:
            label_exprs = [
                f"'{spec.name}' AS table_name",
                f"'{key.column}' AS column_name",
            ]
            non_null = read_table(spark, data_dir, spec).filter(
                f"{key.column} IS NOT NULL"
            )
            key_dfs.append(
                non_null.selectExpr(*label_exprs, f"{key.column} AS id_value")
            )
            frequent_items = key_dfs[-1].freqItems(["id_value"], share / 2).toDF("ids")
            candidates.append(
                frequent_items.selectExpr(*label_exprs, "explode(ids) AS id_value")
            )

    # A sketch holds at most 2 / share ids, which bounds this broadcast and the window below.
    candidates = broadcast(
        union_all(candidates).selectExpr("*", "id_value AS candidate")
    )
    joined = union_all(key_dfs).join(
        candidates, ["table_name", "column_name", "id_value"], "left"
    )
    counts = aggregate_by(
        joined, ["table_name", "column_name", "candidate"], "count(*) AS holding"
    )
    counts_with_totals = counts.selectExpr(
        "table_name",
        "column_name",
        "candidate AS id_value",
        "sum(holding) OVER (PARTITION BY table_name, column_name) AS filled_rows",
        "holding AS count_estimate",
    )
    return counts_with_totals.filter(
        f"id_value IS NOT NULL AND count_estimate >= {share:f} * filled_rows"
    )


def _profile_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile one table, projecting text lengths and collation keys first so they use codegen."""
    input_exprs, profile_exprs = {}, []
    for column in spec.columns:
        name = column.name
        input_exprs[name] = collation_key(name) if column.is_text else name
        if column.is_text:
            input_exprs[f"{name}_bytes"] = f"octet_length({name})"
        max_bytes = f"max({name}_bytes)" if column.is_text else "NULL"
        profile_exprs.append(
            f"struct('{name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_count, bigint({max_bytes}) AS max_bytes, "
            f"hll_sketch_estimate({distinct_sketch(name)}) AS distinct_estimate)"
        )
    projected = df.selectExpr(*alias_expressions(input_exprs))
    profiled = projected.selectExpr(f"array({', '.join(profile_exprs)}) AS found")
    return profiled.selectExpr(f"'{spec.name}' AS table_name", "inline(found)")
