"""Exact nearest neighbours along one integer axis, without a cross join within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.numbering import add_running_total
from gablework.operators.ranking import top_k_per_group
from gablework.operators.skew import lookup_join


def nearest_neighbor_join(
    targets: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    axis: str,
    tiebreaker: str,
    k: int,
) -> DataFrame:
    """Join each target to the ``k`` candidates with the same ``keys`` that are nearest on ``axis``.

    The result has the columns of both inputs, plus ``distance`` and ``row_no``. Ties are broken
    by ascending ``tiebreaker``.

    Rows are first grouped into distinct points. Points with candidates are then ranked along the
    axis, so a target's neighbours lie within ``k`` ranks on either side of its own, regardless of
    distance. The cost is linear in the row count.
    """
    point_cols = [*keys, axis]
    payload_cols = [name for name in candidates.columns if name not in point_cols]
    top_candidates = top_k_per_group(candidates, point_cols, [tiebreaker], k)
    top_candidates = top_candidates.selectExpr(
        *point_cols, f"struct({', '.join(payload_cols)}) AS offer"
    )
    points = aggregate_by(
        union_all([top_candidates, targets.select(*point_cols)]),
        point_cols,
        "collect_list(offer) AS offers",
        "bool_or(offer IS NULL) AS is_target",
    )
    points = add_running_total(points, point_cols, "int(size(offers) > 0)", "level")

    candidate_points = points.filter("size(offers) > 0").selectExpr(
        *keys, "level", f"{axis} AS at", "offers"
    )
    probes = points.filter("is_target").selectExpr(
        *point_cols, f"explode(sequence(level - {k - 1}, level + {k})) AS level"
    )
    neighbors = lookup_join(probes, candidate_points, [*keys, "level"]).selectExpr(
        *point_cols, f"abs({axis} - at) AS distance", "inline(offers)"
    )
    return lookup_join(
        targets,
        top_k_per_group(neighbors, point_cols, ["distance", tiebreaker], k),
        point_cols,
    )
