"""Discover functional dependencies that the schema doesn't declare."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.text import collation_key, literals
from gablework.operators.frames import records_frame, aggregate_by, union_all
from gablework.operators.skew import HotKeys
from gablework.schema import TABLES, TableSpec
from gablework.session import map_concurrently
from gablework.sources.store import read_table

_DIGEST_CHARS = 44
_SEPARATOR, _NULL = r"'\u0000'", r"'\u0001'"
# Target number of value pairs per task, so that the aggregation fits in memory.
_PAIRS_PER_TASK = 1_000_000


def discover_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact functional dependency strength of every ordered column pair in each table.

    Text is compared by collation key. Primary keys determine every column, so they are excluded.
    """

    def profile_table(spec: TableSpec) -> DataFrame:
        normalized_exprs = [
            f"{collation_key(c.name) if c.is_text else c.name} AS {c.name}"
            for c in spec.columns
        ]
        df = read_table(spark, data_dir, spec).selectExpr(*normalized_exprs)
        return profile_functional_dependencies(df, spec.names[1:]).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )

    return union_all(map_concurrently(spark, profile_table, TABLES))


def profile_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per (``determinant``, ``dependent``) pair among two or more ``columns``.

    ``compared_rows`` counts rows with a non-null determinant, and ``group_count`` its distinct
    values. ``violating_rows`` is the minimum number of those rows to remove for the dependency to
    hold (Kivinen and Mannila, 1995). A null dependent counts as a distinct value. ``strength`` is
    the fraction of duplicate determinant rows that satisfy the dependency, or null if there are no
    duplicates.

    Value pairs are counted once for both directions. Every group retains at least one row, so pairs
    that occur only once are filtered out early. Long values are shuffled as SHA-256 digests.
    """
    # Earlier columns are shuffled fewer times, so put wide, high-cardinality columns first.
    cost_template = "coalesce(avg(octet_length(string({0}))) * sqrt(approx_count_distinct({0}, 0.2)), 0)"
    stat_exprs = [
        f"struct({cost_template.format(name)}, count({name}))" for name in columns
    ]
    n_rows, *stats = df.selectExpr("count(*)", *stat_exprs).collect()[0]
    stats, columns = zip(*sorted(zip(stats, columns), reverse=True))
    indices = range(len(columns))
    values = df.selectExpr(*(f"string({columns[i]}) AS v{i}" for i in indices))
    values = values.selectExpr(
        f"array({', '.join(_compact_value_expr(f'v{i}') for i in indices)}) AS row"
    )
    pair_counts = _count_value_pairs(
        values, n_rows * sum(indices, len(columns))
    ).filter("count > 1")
    directed_pairs = pair_counts.selectExpr(
        "stack(2, a, b, in_a, b, a, in_b) AS (a, b, value)", "count"
    )
    groups = aggregate_by(
        directed_pairs.filter(f"value <> {_NULL}"),
        ["a", "b", "value"],
        "max(count) - 1 AS agreeing",
    )
    all_pairs = records_frame(
        df.sparkSession, list(product(indices, indices)), a="int", b="int"
    )
    totals = aggregate_by(
        union_all([groups, all_pairs]),
        ["a", "b"],
        "coalesce(sum(agreeing), 0) AS agreeing",
    ).selectExpr("*", "max(IF(a = b, agreeing, 0)) OVER (PARTITION BY a) AS repeats")
    names = f"array({literals(columns)})"
    non_null_count = f"array({literals(count for _, count in stats)})[a]"
    return totals.filter("a <> b").selectExpr(
        f"{names}[a] AS determinant",
        f"{names}[b] AS dependent",
        f"{non_null_count} AS compared_rows",
        f"{non_null_count} - repeats AS group_count",
        "repeats - agreeing AS violating_rows",
        "try_divide(agreeing, repeats) AS strength",
    )


def _count_value_pairs(values: DataFrame, n_pairs: int) -> DataFrame:
    """Count the ``row`` arrays with ``in_a`` at index ``a`` and ``in_b`` at a later index ``b``.

    When ``b`` equals ``a``, ``in_b`` is ``_NULL`` and ``count`` is the frequency of ``in_a`` alone.
    Each value is shuffled once with the rest of its row, then exploded into pairs. Hot keys skip
    the repartition and are aggregated map-side first to avoid skew.
    """

    def count_pairs(df: DataFrame) -> DataFrame:
        pairs = df.selectExpr(
            *partition_keys, f"posexplode(split(rest, {_SEPARATOR})) AS (step, in_b)"
        )
        return aggregate_by(
            pairs, [*partition_keys, "a + step AS b", "in_b"], "count(*) AS count"
        )

    partition_keys = ["a", "in_a"]
    suffix_expr = (
        f"concat_ws({_SEPARATOR}, {_NULL}, slice(row, a + 2, size(row))) AS rest"
    )
    suffixes = values.selectExpr(
        "row", "posexplode_outer(row) AS (a, in_a)"
    ).selectExpr(*partition_keys, suffix_expr)
    n_partitions = n_pairs // _PAIRS_PER_TASK + 2
    if not (hot_keys := HotKeys.of(suffixes, partition_keys)):
        return count_pairs(suffixes.repartition(n_partitions, *partition_keys))
    non_skewed = suffixes.filter(f"NOT {hot_keys.is_hot}").repartition(
        n_partitions, *partition_keys
    )
    return union_all(map(count_pairs, [non_skewed, suffixes.filter(hot_keys.is_hot)]))


def _compact_value_expr(value: str) -> str:
    """Return SQL that encodes ``value`` as a short, unique string without the separator."""
    can_skip_hash = (
        f"octet_length({value}) < {_DIGEST_CHARS} AND is_valid_utf8({value})"
        f" AND NOT contains({value}, {_SEPARATOR}) AND {value} <> {_NULL}"
    )
    return f"coalesce(IF({can_skip_hash}, {value}, base64(unhex(sha2({value}, 256)))), {_NULL})"
