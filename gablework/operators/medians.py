"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gablework.operators.frames import aggregate_by
from gablework.operators.numbering import add_running_total
from gablework.operators.sizing import materialize_for_stats
from gablework.operators.skew import lookup_join

# A bin spans 1% of its value, so fewer than 150,000 bins cover all positive doubles.
_BINS_PER_LOG_UNIT = 100


def exact_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``: the value at rank ceil(n / 2). Values must be positive.

    Spark's exact percentile holds a whole group in one task's memory. This instead uses a
    log-scale histogram to find each median's bin, then sorts only that bin's distinct values.
    """
    binned = rows.selectExpr(
        *keys, value_col, f"floor(ln({value_col}) * {_BINS_PER_LOG_UNIT}) AS bin"
    )
    window = f"PARTITION BY {', '.join(keys)}"
    histogram = aggregate_by(binned, [*keys, "bin"], "count(*) AS size").selectExpr(
        "*",
        f"(sum(size) OVER ({window}) + 1) DIV 2 AS middle",
        f"sum(size) OVER ({window} ORDER BY bin) - size AS below",
    )
    median_bins = histogram.filter("below < middle AND middle <= below + size")
    median_bins = materialize_for_stats(
        median_bins.selectExpr(*keys, "bin", "middle - below AS wanted")
    )

    candidates = lookup_join(binned, median_bins, [*keys, "bin"])
    value_counts = aggregate_by(
        candidates, [*keys, "wanted", value_col], "count(*) AS copies"
    )
    value_counts = add_running_total(
        value_counts, [*keys, value_col], "copies", "through"
    )
    ranks = aggregate_by(value_counts, keys, "min(through - copies + wanted) AS place")
    medians = lookup_join(value_counts, ranks, keys).filter(
        "through - copies < place AND place <= through"
    )
    return medians.selectExpr(*keys, f"{value_col} AS median")
