"""Top-k item co-occurrence over large baskets, without enumerating all pairs.

Ties go to the lower id, so candidates are processed in id order, in geometrically growing batches.
A later candidate must therefore *exceed* a query item's threshold (``floor``), the overlap of its
k-th best match. A query item is finished once its threshold reaches its own basket count, and
candidates in too few baskets to exceed any threshold are pruned. The rest are compared in tiles of
bounded size, which receive each basket's members as one row and return only improved matches.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gablework.operators.frames import aggregate_by
from gablework.operators.numbering import add_running_total
from gablework.operators.ranking import top_k_per_group
from gablework.operators.sizing import get_shuffle_partitions
from gablework.sources.scratch import materialize

# Item-basket memberships in the first candidate batch, and the growth factor between batches.
FIRST_TURN, GROWTH = 100_000, 8
# Approximate maximum number of memberships on each side of a tile.
TILE_MEMBERSHIPS = 1_000_000

# Query items are spread across all tasks, provided each task gets at least this many memberships.
_MIN_BAND_SIZE = 10_000
_OVERLAP_SCHEMA = "item bigint, other bigint, shared bigint"


def find_top_overlaps(items: DataFrame, keep: int, at_least: int) -> DataFrame:
    """Return each query ``item``'s top ``keep`` matches (``other``) by ``shared`` basket count.

    ``items`` has ``item``, its distinct ``baskets`` and ``asks``, which flags query items. Every
    item is a candidate, so self-matches are included. A match must share ``at_least`` baskets.
    """
    items = materialize(add_running_total(items, ["item"], "size(baskets)", "through"))
    n_memberships = items.selectExpr("coalesce(max(through), 0)").collect()[0][0]
    queries = items.filter("asks").selectExpr(
        "item", "baskets", f"{at_least - 1}L AS floor"
    )
    top_matches = items.selectExpr(
        "item", "item AS other", "0L AS shared", "0 AS row_no"
    ).limit(0)
    start, stop = 0, FIRST_TURN
    while start < n_memberships:
        query_size, min_threshold = queries.selectExpr(
            "sum(size(baskets))", "min(floor)"
        ).collect()[0]
        if not query_size:
            break
        candidates = items.filter(f"through BETWEEN {start + 1} AND {stop}")
        candidates = candidates.filter(f"size(baskets) > {min_threshold}")
        matches = _find_tile_candidates(
            queries, query_size, candidates, min(stop, n_memberships) - start, keep
        )
        merged = top_matches.drop("row_no").union(matches)
        top_matches = materialize(
            top_k_per_group(merged, ["item"], ["shared DESC", "other"], keep)
        )
        start, stop = stop, stop * GROWTH
        if start < n_memberships:
            updated = queries.join(
                top_matches.filter(f"row_no = {keep}"), "item", "left"
            )
            updated = updated.selectExpr(
                "item", "baskets", "coalesce(shared, floor) AS floor"
            )
            queries = materialize(updated.filter("size(baskets) > floor"))
    return top_matches.drop("row_no")


def _find_tile_candidates(
    queries: DataFrame,
    query_size: int,
    candidates: DataFrame,
    batch_size: int,
    keep: int,
) -> DataFrame:
    """Return, per tile, each query item's top ``keep`` candidates that exceed its threshold."""

    def score_tile(tile_queries: pa.Table, baskets: pa.Table) -> pa.Table:
        """Find a tile's top matches, using bitsets for dense baskets and posting lists otherwise."""
        members = baskets["members"].combine_chunks()
        ids, indices = np.unique(members.flatten(), return_inverse=True)
        sizes = members.value_lengths().to_numpy()
        postings = dict(
            zip(baskets["basket"].to_pylist(), np.split(indices, np.cumsum(sizes)))
        )
        dense = [
            basket
            for basket, posting in postings.items()
            if 64 * len(posting) >= len(ids)
        ]
        bits = {
            basket: (i // 64, np.uint64(1 << i % 64)) for i, basket in enumerate(dense)
        }
        words = np.zeros((math.ceil(len(dense) / 64), len(ids)), np.uint64)
        for basket, (word, bit) in bits.items():
            words[word, postings.pop(basket)] |= bit

        def find_overlaps_above(
            query_baskets: list[int], threshold: int
        ) -> tuple[np.ndarray, np.ndarray]:
            sparse = [
                postings[basket] for basket in query_baskets if basket in postings
            ]
            others, overlaps = np.unique(
                np.concatenate([indices[:0], *sparse]), return_counts=True
            )
            masks = {}
            for word, bit in (
                bits[basket] for basket in query_baskets if basket in bits
            ):
                masks[word] = masks.get(word, 0) | bit
            if not masks:
                return others[overlaps > threshold], overlaps[overlaps > threshold]
            counts = np.zeros(len(ids), np.min_scalar_type(len(query_baskets)))
            counts[others] = overlaps
            for word, mask in masks.items():
                counts += np.bitwise_count(words[word] & mask)
            others = np.flatnonzero(counts > threshold)
            return others, counts[others].astype(np.int64)

        results = [np.empty((3, 0), np.int64)]
        for query in tile_queries.to_pylist():
            others, overlaps = find_overlaps_above(query["baskets"], query["floor"])
            if len(others) > keep:
                top_indices = np.argpartition(others - overlaps * len(ids), keep)[:keep]
                others, overlaps = others[top_indices], overlaps[top_indices]
            results.append(
                np.stack([np.full(len(others), query["item"]), ids[others], overlaps])
            )
        return pa.table(list(np.hstack(results)), ["item", "other", "shared"])

    n_tiles = math.ceil(batch_size / TILE_MEMBERSHIPS)
    n_tasks = get_shuffle_partitions(queries)
    min_bands = min(math.ceil(n_tasks / n_tiles), query_size // _MIN_BAND_SIZE)
    n_bands = max(min_bands, math.ceil(query_size / TILE_MEMBERSHIPS))
    queries = queries.selectExpr("*", f"pmod(xxhash64(item), {n_bands}) AS band")
    replicated_queries = queries.selectExpr(
        "*", f"explode(sequence(0L, {n_tiles - 1})) AS tile"
    )
    band_baskets = queries.selectExpr("band", "explode(baskets) AS basket").distinct()
    baskets = aggregate_by(
        candidates.selectExpr("item", "explode(baskets) AS basket"),
        [f"pmod(xxhash64(item, 1), {n_tiles}) AS tile", "basket"],
        "collect_list(item) AS members",
    )
    tile_baskets = band_baskets.selectExpr(
        "*", f"explode(sequence(0L, {n_tiles - 1})) AS tile"
    )
    left, right = (
        rows.toDF(*rows.columns)
        .repartition(n_tasks, "band", "tile")
        .groupBy("band", "tile")
        for rows in (replicated_queries, baskets.join(tile_baskets, ["tile", "basket"]))
    )
    return left.cogroup(right).applyInArrow(score_tile, _OVERLAP_SCHEMA)
