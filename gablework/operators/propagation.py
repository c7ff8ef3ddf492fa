"""PageRank (Brin and Page, 1998) on an undirected bipartite graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gablework.operators.frames import aggregate_by
from gablework.operators.sizing import MEGABYTE, tasks_for
from gablework.operators.skew import HotKeys
from gablework.session import map_concurrently
from gablework.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 5


def bipartite_page_rank(
    edges: DataFrame, ranked_col: str, other_col: str, iterations: int, damping: float
) -> DataFrame:
    """Return ``degree`` and ``score`` for each node in ``ranked_col``. ``edges`` must be distinct.

    All scores start at 1. Each side's scores depend only on the other side's previous scores, so
    each iteration updates only the side needed for the final result, which halves the work.
    Edges are partitioned once per side, with hot nodes salted, and only scores are shuffled.
    """
    edges = materialize(edges.select(ranked_col, other_col))
    sides = [ranked_col, other_col]
    hot_keys = dict(
        zip(
            sides,
            map_concurrently(
                edges.sparkSession, lambda s: HotKeys.of(edges, [s]), sides
            ),
        )
    )
    edges_by_side = {side: _partition_edges(edges, hot_keys[side]) for side in sides}

    src, dst = sides if iterations % 2 == 0 else reversed(sides)
    scores = aggregate_by(edges, [src], "count(*) AS degree", "1D AS score")
    try:
        for step in range(1, iterations + 1):
            contributions = hot_keys[src].copy(
                scores.selectExpr(src, "score / degree AS share")
            )
            scores = aggregate_by(
                edges_by_side[src].join(contributions, hot_keys[src].join_keys),
                [dst],
                "count(*) AS degree",
                f"1 - {damping}D + {damping}D * sum(share) AS score",
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
                scores = materialize(scores)
            src, dst = dst, src
    finally:
        for side in sides:
            edges_by_side[side].unpersist()
    return scores


def _partition_edges(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    salted = hot_keys.deal(edges).repartition(
        tasks_for(edges, MEGABYTE), *hot_keys.join_keys
    )
    return salted.sortWithinPartitions(*hot_keys.join_keys).persist()
