"""Compute the exact top-k co-occurring items for each item, even with very large baskets.

A basket of n items implies n * n pairs. Small baskets are expanded with a self-join, but the pairs
of a large basket are never materialized or shuffled. Items in exactly the same large baskets form
an equivalence class with respect to those baskets, so each class needs only one query item, and
only its lowest few ids can be candidates. ``overlaps`` finds the top matches among those items,
pruning most pairs up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.overlaps import find_top_overlaps
from gablework.operators.ranking import top_k_per_group
from gablework.operators.sizing import MEGABYTE, tasks_for
from gablework.operators.skew import join_many_to_many, lookup_join
from gablework.sources.scratch import materialize

MIN_SHARED = 2
# Baskets with more items than this are excluded from the self-join and handled separately.
LARGE_BASKET_THRESHOLD = 500
_TILE_ITEMS = 100


def top_co_occurring_items(
    memberships: DataFrame, k: int, giant_above: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the top ``k`` co-occurring items per item, from distinct (``basket``, ``item``) rows.

    Pairs must share at least two baskets and are ranked by that count, with ties going to the lower
    id. The output columns are ``item``, ``other``, ``shared`` and ``row_no``.
    """
    memberships = materialize(memberships.select("basket", "item"))
    frequent_items = (
        memberships.groupBy("item")
        .count()
        .filter(f"count >= {MIN_SHARED}")
        .select("item")
    )
    memberships = materialize(
        lookup_join(memberships, frequent_items, ["item"], "left_semi")
    )

    large_basket_sizes = (
        memberships.groupBy("basket").count().filter(f"count > {giant_above}")
    )
    if large_basket_sizes.isEmpty():
        counts = _symmetrize_pairs(_count_shared_baskets(memberships))
    else:
        large_baskets = materialize(large_basket_sizes.select("basket"))
        large_memberships = materialize(
            lookup_join(memberships, large_baskets, ["basket"], "left_semi")
        )
        signature = ", ".join(f"bit_xor(xxhash64({salt}, basket))" for salt in (1, 2))
        agg_exprs = ["count(*) AS giants", f"struct({signature}) AS class"]
        items = materialize(aggregate_by(large_memberships, ["item"], *agg_exprs))
        small_counts = materialize(
            _count_shared_baskets(
                lookup_join(memberships, large_baskets, ["basket"], "left_anti")
            )
        )
        candidate_dfs = [
            _symmetrize_pairs(
                _add_large_basket_counts(small_counts, items, large_memberships)
            ),
            _large_basket_candidates(
                items.filter(f"giants >= {MIN_SHARED}"), large_memberships, k
            ),
        ]
        counts = aggregate_by(
            union_all(candidate_dfs), ["item", "other"], "max(shared) AS shared"
        )

    frequent_pairs = counts.filter(f"shared >= {MIN_SHARED}")
    return top_k_per_group(frequent_pairs, ["item"], ["shared DESC", "other"], k)


def _count_shared_baskets(memberships: DataFrame) -> DataFrame:
    """Count ``shared`` baskets per pair with ``item`` < ``other``, tiling baskets to limit skew."""
    basket_sizes = memberships.groupBy("basket").count().filter("count > 1")
    tile_counts = basket_sizes.selectExpr(
        "basket", f"ceil(count / {_TILE_ITEMS}) AS tiles"
    )
    tiled = lookup_join(memberships, tile_counts, ["basket"])
    join_keys = ["basket", "tile"]
    num_partitions = tasks_for(memberships, MEGABYTE // 16)
    salted = tiled.selectExpr("basket", "pmod(xxhash64(item), tiles) AS tile", "item")
    replicated = tiled.selectExpr(
        "basket", "explode(sequence(0L, tiles - 1)) AS tile", "item AS other"
    )
    pairs = (
        salted.repartition(num_partitions, *join_keys)
        .join(replicated, join_keys)
        .filter("item < other")
    )
    return aggregate_by(pairs, ["item", "other"], "count(*) AS shared")


def _add_large_basket_counts(
    counts: DataFrame, items: DataFrame, large_memberships: DataFrame
) -> DataFrame:
    """Add each pair's common large baskets to ``shared``, probing with the rarer item's baskets."""
    pairs = lookup_join(counts, items.select("item", "giants"), ["item"])
    other_items = items.selectExpr("item AS other", "giants AS other_giants")
    pairs = materialize(
        lookup_join(pairs, other_items, ["other"], skewed_like=counts).selectExpr(
            "IF(giants <= other_giants, item, other) AS item",
            "IF(giants <= other_giants, other, item) AS other",
        )
    )
    probes = join_many_to_many(pairs, large_memberships, ["item"])
    other_memberships = large_memberships.selectExpr("basket", "item AS other")
    matches = lookup_join(
        probes, other_memberships, ["basket", "other"], "left_semi"
    ).selectExpr(
        "least(item, other) AS item", "greatest(item, other) AS other", "1L AS shared"
    )
    return aggregate_by(
        union_all([counts, matches]), ["item", "other"], "sum(shared) AS shared"
    )


def _large_basket_candidates(
    items: DataFrame, large_memberships: DataFrame, k: int
) -> DataFrame:
    """Return all pairs that could rank in an item's top ``k`` without sharing a small basket."""
    representatives = materialize(top_k_per_group(items, ["class"], ["item"], k + 1))
    candidates = lookup_join(
        large_memberships,
        representatives.selectExpr("item", "row_no = 1 AS asks"),
        ["item"],
    )
    candidates = materialize(
        aggregate_by(candidates, ["item", "asks"], "collect_list(basket) AS baskets")
    )
    top_overlaps = find_top_overlaps(candidates, k + 1, MIN_SHARED)
    class_overlaps = materialize(
        top_overlaps.join(representatives, "item").select("class", "other", "shared")
    )
    pairs = lookup_join(items, class_overlaps, ["class"])
    return pairs.filter("item <> other").select("item", "other", "shared")


def _symmetrize_pairs(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "shared"
    )
