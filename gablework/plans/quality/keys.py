"""Cross-row constraint checks: primary, unique and foreign keys.

Row counts use map-side partial aggregation, so hot keys do not skew the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.rules import comparison_keys
from gablework.operators.frames import (
    alias_expressions,
    records_frame,
    aggregate_by,
    union_all,
)
from gablework.operators.id_set import (
    id_bitmap_agg,
    id_block_start,
    has_unique_non_null_ids,
)
from gablework.operators.sizing import fits_broadcast
from gablework.operators.unique_keys import find_duplicate_candidates
from gablework.schema import FAVORITES, IMAGES, TABLES, USERS, TableSpec, UniqueKey
from gablework.session import map_concurrently
from gablework.sources.deliveries import read_delivery
from gablework.sources.store import Store, read_table
from gablework.sources.table import resolve_output_folder, publish

# Spans of ids are merged in blocks of 2 ** 26, then 2 ** 45 consecutive integers, then per table.
_BLOCK_EXPRS = ("shiftright(min_id, 26)", "shiftright(min_id, 45)", "table_name")


def check_primary_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count null and duplicate ids per stored table, and duplicate ``seq`` values per delivery.

    Every duplicate key is written to ``output`` with its table name and row count.
    """
    sources = {
        spec.name: (read_table(spark, data_dir, spec), spec.key) for spec in TABLES
    }
    sources |= {
        spec.delivery: (read_delivery(spark, data_dir, spec), "seq") for spec in TABLES
    }
    key_dfs = [
        df.selectExpr(f"'{name}' AS table_name", f"{key} AS key_value")
        for name, (df, key) in sources.items()
    ]

    def skip_if_valid(df: DataFrame) -> DataFrame:
        """Skip the per-key count for a large table whose bitmaps show unique, non-null ids."""
        can_skip = not fits_broadcast(df) and has_unique_non_null_ids(df, "key_value")
        return df.limit(0) if can_skip else df

    candidates = union_all(map_concurrently(spark, skip_if_valid, key_dfs)).dropna()
    counts = aggregate_by(
        candidates, ["table_name", "key_value"], "count(*) AS row_count"
    )
    duplicates = publish(
        counts.filter("row_count > 1"),
        resolve_output_folder(spark, output, "repeated-keys"),
    )
    summary_inputs = [
        records_frame(spark, [(name,) for name in sources], table_name="string"),
        union_all(key_dfs).selectExpr("table_name", "key_value IS NULL AS is_null"),
        duplicates.selectExpr("table_name", "key_value", "row_count - 1 AS surplus"),
    ]
    return aggregate_by(
        union_all(summary_inputs),
        ["table_name"],
        "count(is_null) AS row_count",
        "count_if(is_null) AS null_keys",
        "count(key_value) AS repeated_keys",
        "coalesce(sum(surplus), 0) AS surplus_rows",
        "min(key_value) AS first_repeated_key",
    )


def check_unique_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate usernames and email addresses, compared by collation key."""
    users = read_table(spark, data_dir, USERS)
    return union_all(
        find_duplicate_keys(users, USERS, key).selectExpr(
            f"'{key.name}' AS column_name",
            f"{key.columns[0]} AS folded_value",
            "row_count",
            "first_id AS first_user_id",
            "last_id AS last_user_id",
        )
        for key in USERS.unique_keys
    )


def check_unique_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate favorites, and duplicate image positions and URLs within a listing."""
    return union_all(
        find_duplicate_keys(read_table(spark, data_dir, spec), spec, key).selectExpr(
            f"'{key.name}' AS key_name", "first_id", "property_id", "row_count"
        )
        for spec in (FAVORITES, IMAGES)
        for key in spec.unique_keys
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values of enforced foreign keys that are missing from the parent table."""
    store = Store(spark, data_dir)
    parent_ids = store.parent_ids(key for spec in TABLES for key in spec.enforced_keys)
    violations = []
    for spec in TABLES:
        for key in spec.enforced_keys:
            references = (
                store.read(spec).select(spec.key, key.column).dropna(subset=key.column)
            )
            missing = aggregate_by(
                parent_ids[key.parent]
                .mark(references, key.column, "found")
                .filter("NOT found"),
                [f"{key.column} AS missing_id"],
                "count(*) AS row_count",
                f"min({spec.key}) AS first_row_id",
            )
            label_exprs = [
                f"'{spec.name}' AS table_name",
                f"'{key.column}' AS column_name",
            ]
            violations.append(missing.selectExpr(*label_exprs, "*"))
    return union_all(violations)


def id_bounds_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's id bounds and gaps, where an in-range foreign key would be an orphan.

    The scan packs ids into 64-bit bitmaps, and only those are shuffled. Adjacent spans are then
    merged block by block, capping window partitions at about a million rows for any distribution.
    """
    ids = union_all(
        read_table(spark, data_dir, spec).selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.key} AS id"
        )
        for spec in TABLES
    )
    spans = reduce(_merge_spans, _BLOCK_EXPRS, _build_bitmap_spans(ids))
    table_names = records_frame(
        spark, [(spec.name,) for spec in TABLES], table_name="string"
    )
    return table_names.join(spans, "table_name", "left").selectExpr(
        "table_name",
        "coalesce(row_count, 0) AS row_count",
        "min_id",
        "max_id",
        "coalesce(max_id - min_id - (id_count - 1), 0) AS missing_ids",
        "coalesce(gap_count, 0) AS gap_count",
        "coalesce(-widest.negated_length, 0) AS longest_gap",
        "IF(gap_count > 0, widest.start, NULL) AS longest_gap_start",
    )


def find_duplicate_keys(df: DataFrame, spec: TableSpec, key: UniqueKey) -> DataFrame:
    """Return the duplicate values of a unique key, with their row count and min and max ids.

    In a large table, keys with text columns are counted by hash first. Text is then shuffled and
    compared exactly only for rows with a duplicate hash.
    """
    key_exprs = alias_expressions(comparison_keys(spec, [key]))
    candidates = df.dropna(subset=list(key.columns)).selectExpr(spec.key, *key_exprs)
    if any(spec.column(name).is_text for name in key.columns) and not fits_broadcast(
        candidates
    ):
        candidates = find_duplicate_candidates(candidates, [key.columns])
    key_counts = aggregate_by(
        candidates,
        key.columns,
        "count(*) AS row_count",
        f"min({spec.key}) AS first_id",
        f"max({spec.key}) AS last_id",
    )
    return key_counts.filter("row_count > 1")


def _sortable_gap_expr(length: str, start: str) -> str:
    """Build a struct expression that sorts gaps by descending length, then ascending start."""
    return f"struct(-bigint({length}) AS negated_length, {start} AS start)"


def _build_bitmap_spans(ids: DataFrame) -> DataFrame:
    bitmaps = aggregate_by(
        ids,
        ["table_name", f"{id_block_start('id')} AS base"],
        "count(*) AS row_count",
        f"{id_bitmap_agg('id')} AS bits",
    )
    # One digit per integer from the bitmap's first id to its last, so gaps are runs of zeros.
    bit_string = "trim(LEADING '0' FROM reverse(bin(bits)))"
    longest_zero_run = f"array_max(split({bit_string}, '1'))"
    min_id = f"base + (length(bin(bits)) - length({bit_string}))"
    return bitmaps.selectExpr(
        "table_name",
        "row_count",
        "bit_count(bits) AS id_count",
        f"{min_id} AS min_id",
        "base + (length(bin(bits)) - 1) AS max_id",
        "bit_count(bits & ~shiftleft(bits, 1)) - 1 AS gap_count",
        f"{_sortable_gap_expr(f'length({longest_zero_run})', f'{min_id} + (instr({bit_string}, {longest_zero_run}) - 1)')} AS widest",
    )


def _merge_spans(spans: DataFrame, block: str) -> DataFrame:
    prev_max_id = "lag(max_id) OVER (PARTITION BY table_name, block ORDER BY min_id)"
    blocks = spans.selectExpr("*", f"{block} AS block")
    merged = aggregate_by(
        blocks.selectExpr("*", f"coalesce(min_id - {prev_max_id} - 1, 0) AS gap"),
        ["table_name", "block"],
        "sum(row_count) AS row_count",
        "sum(id_count) AS id_count",
        "min(min_id) AS min_id",
        "max(max_id) AS max_id",
        "sum(gap_count) + count_if(gap > 0) AS gap_count",
        f"min(least(widest, {_sortable_gap_expr('gap', 'min_id - gap')})) AS widest",
    )
    return merged.drop("block")
