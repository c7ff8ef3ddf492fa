"""Test operators against brute-force results, including skewed data and large-table code paths."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gablework.functions.draws import SeededRandom
from gablework.operators import co_occurrence, overlaps, unique_keys
from gablework.operators.co_occurrence import top_co_occurring_items
from gablework.operators.components import connected_components
from gablework.operators.id_set import IdSet
from gablework.operators.key_pool import KeyPool, sample_distinct_pairs
from gablework.operators.medians import exact_medians
from gablework.operators.nearest import nearest_neighbor_join
from gablework.operators.numbering import (
    number_rows,
    add_group_row_number,
    add_running_total,
)
from gablework.operators.propagation import bipartite_page_rank
from gablework.operators.sessions import sessionize
from gablework.operators.skew import (
    HotKeys,
    join_many_to_many,
    lookup_join,
    repeat_rows,
)
from gablework.operators.unique_keys import deduplicate_by_keys
from gablework.sources.scratch import materialize
from tests.support import NOW, counting_rows, collect_tuples


def create_df(spark, rows, *columns):
    table = pa.table(dict(zip(columns, zip(*rows))))
    return spark.createDataFrame(table).repartition(3)


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, as_if_large, rng, how):
    rows = [(n, rng.choice([1, 2, None, rng.randrange(60)])) for n in range(400)]
    children = create_df(spark, rows, "id", "parent")
    parents = create_df(
        spark, [(key, f"p{key}") for key in range(1, 50, 2)], "parent", "name"
    )
    actual = lookup_join(children, parents, ["parent"], how)
    assert Counter(collect_tuples(actual)) == Counter(
        collect_tuples(children.join(parents, "parent", how))
    )


def test_many_to_many_join_handles_hot_keys_on_both_sides(spark, as_if_large, rng):
    left = create_df(
        spark, [(rng.choice([1, 2, n]), n) for n in range(100)], "key", "left_id"
    )
    right = create_df(
        spark, [(rng.choice([2, 3, n]), n) for n in range(100)], "key", "right_id"
    )
    actual = join_many_to_many(left, right, ["key"])
    assert sorted(collect_tuples(actual)) == sorted(
        collect_tuples(left.join(right, "key"))
    )


def test_hot_key_is_salted_across_buckets(spark, as_if_large):
    df = spark.range(900).selectExpr("id", "IF(id % 3 = 0, -1L, id) AS parent")
    hot_keys = HotKeys.of(df, ["parent"])
    assert len(hot_keys.pieces) == 1
    assert (
        max(Counter(collect_tuples(hot_keys.deal(df), *hot_keys.join_keys)).values())
        < 30
    )


def test_id_set_membership_is_exact(spark, as_if_large):
    member_ids = [-(2**63), -65, -64, -1, 0, 5, 63, 64, 2**63 - 1]
    lookup_ids = [*member_ids, *[5] * 30, *[None] * 30, -63, 1, 62, 65, 128, 2**63 - 2]
    id_set = IdSet.of(create_df(spark, [(n,) for n in member_ids], "id"), "id")
    actual = id_set.mark(
        create_df(spark, list(enumerate(lookup_ids)), "at", "parent"),
        "parent",
        "exists",
    )
    expected = [
        (i, n, None if n is None else n in member_ids) for i, n in enumerate(lookup_ids)
    ]
    assert sorted(collect_tuples(actual)) == expected


@pytest.mark.parametrize("keep_order", [False, True])
def test_row_numbers_are_consecutive_across_partitions(
    spark, many_slices, rng, keep_order
):
    rows = [
        (rng.choice([5, rng.randrange(-9, 9)]), n * 2**50) for n in range(-150, 150)
    ]
    numbered_df = number_rows(
        create_df(spark, rows, "a", "b"), ["a DESC", "b"], "n", 8, keep_order
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    actual = collect_tuples(numbered_df if keep_order else numbered_df.orderBy("n"))
    assert actual == [(*row, n) for n, row in enumerate(sorted_rows, 8)]


def test_running_total_accumulates_across_partitions(spark, many_slices, rng):
    weights = [rng.randrange(4) for _ in range(200)]
    totals = add_running_total(
        create_df(spark, list(enumerate(weights)), "at", "w"), ["at"], "w", "total"
    )
    assert sorted(collect_tuples(totals, "at", "total")) == list(
        enumerate(accumulate(weights))
    )


def test_group_row_number_handles_hot_and_regular_keys(
    spark, as_if_large, many_slices, rng
):
    rows = [(rng.choice([1, None, rng.randrange(80)]), n) for n in range(300)]
    key_counts, expected = Counter(), set()
    for key, n in rows:
        key_counts[key] += 1
        expected.add((key, n, key_counts[key]))
    actual = collect_tuples(
        add_group_row_number(
            create_df(spark, rows, "key", "n"), ["key"], ["n"], "place"
        )
    )
    assert len(actual) == len(rows) and set(actual) == expected


def simulate_row_by_row_insert(pairs):
    seen_a, seen_b, inserted = set(), set(), []
    for seq, (key_a, key_b) in enumerate(pairs):
        if key_a not in seen_a and key_b not in seen_b:
            seen_a.add(key_a)
            seen_b.add(key_b)
            inserted.append((seq,))
    return inserted


def run_keep_first(spark, pairs, **limits):
    df = create_df(
        spark, [(seq, *pair) for seq, pair in enumerate(pairs)], "seq", "a", "b"
    )
    return sorted(
        collect_tuples(deduplicate_by_keys(df, [["a"], ["b"]], "seq", **limits), "seq")
    )


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=15, max_size=40
    )
)
def test_deduplicate_matches_row_by_row_insert(spark, pairs):
    assert run_keep_first(spark, pairs) == simulate_row_by_row_insert(pairs)


def test_deduplicate_handles_chains_and_hot_keys_too_large_for_one_task(
    spark, as_if_large, rng
):
    chain = [(100 + (n + 1) // 2, 100 + n // 2) for n in range(50)]
    skewed_pairs = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(40)) for _ in range(120)
    ]
    pairs = chain[:25] + skewed_pairs + chain[25:]
    assert run_keep_first(spark, pairs, settle_rows=30) == simulate_row_by_row_insert(
        pairs
    )


def test_deduplicate_resolves_independent_short_chains_in_one_pass(spark, monkeypatch):
    pairs = [
        (99 * chain + (n + 1) // 2, 99 * chain + n // 2)
        for n in range(30)
        for chain in range(300)
    ]
    calls, original = [], unique_keys._settle
    monkeypatch.setattr(
        unique_keys, "_settle", lambda *args: calls.append(args) or original(*args)
    )
    assert run_keep_first(spark, pairs, settle_rows=30) == simulate_row_by_row_insert(
        pairs
    )
    assert len(calls) == 1


def test_connected_components_handles_long_chains_and_stars(spark, as_if_large, rng):
    shuffled_nodes = rng.sample(range(1000, 1060), 60)
    components = [list(range(60)), shuffled_nodes, [-5, 2**62], list(range(200, 260))]
    edges = [edge for chain in components[:3] for edge in zip(chain, chain[1:])]
    edges += [(leaf, 259) for leaf in range(200, 259)]
    actual = connected_components(create_df(spark, edges, "x", "y"), finish_edges=60)
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert sorted(collect_tuples(actual)) == sorted(expected)


def test_medians_are_exact(spark, as_if_large, rng):
    groups = {
        "one": [3.0],
        "even": [1.0, 2.0, 3.0, 1e12],
        "tied": [7.0] * 90 + [rng.uniform(1, 20) for _ in range(60)],
        "narrow": [100 + rng.random() / 10 for _ in range(101)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    actual = exact_medians(create_df(spark, rows, "name", "value"), ["name"], "value")
    assert dict(collect_tuples(actual)) == {
        n: sorted(v)[(len(v) - 1) // 2] for n, v in groups.items()
    }


def test_nearest_neighbor_join_matches_brute_force(spark, as_if_large, rng):
    def make_rows(count, groups):
        positions = [rng.choice([50, rng.randrange(100), 10**9]) for _ in range(count)]
        return [(n, rng.choice(groups), pos) for n, pos in enumerate(positions)]

    targets = make_rows(150, "abcx")
    candidates = make_rows(120, "ab") + [(999, "c", 3)]
    expected = []
    for target, group, target_pos in targets:
        ranked = sorted(
            (abs(target_pos - pos), n)
            for n, other_group, pos in candidates
            if other_group == group
        )
        expected += [(target, rank, *pair) for rank, pair in enumerate(ranked[:3], 1)]
    actual = nearest_neighbor_join(
        create_df(spark, targets, "target", "g", "place"),
        create_df(spark, candidates, "candidate", "g", "place"),
        ["g"],
        "place",
        "candidate",
        3,
    )
    assert (
        sorted(collect_tuples(actual, "target", "row_no", "distance", "candidate"))
        == expected
    )


def test_co_occurrence_is_exact_with_oversized_baskets(spark, rng, monkeypatch):
    monkeypatch.setattr(overlaps, "FIRST_TURN", 40)
    monkeypatch.setattr(overlaps, "TILE_MEMBERSHIPS", 90)
    sizes = [110, 90, 70, 30, 20, 12] + [rng.randint(1, 8) for _ in range(90)]
    baskets = [rng.sample(range(120), size) for size in sizes]
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    candidates_by_item = defaultdict(list)
    for (item, other), count in pair_counts.items():
        if count >= 2:
            candidates_by_item[item].append((-count, other))
    expected = [
        (item, rank, other, -neg_count)
        for item, candidates in sorted(candidates_by_item.items())
        for rank, (neg_count, other) in enumerate(sorted(candidates)[:4], 1)
    ]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    actual = top_co_occurring_items(
        create_df(spark, rows, "basket", "item"), k=4, giant_above=10
    )
    assert (
        sorted(collect_tuples(actual, "item", "row_no", "other", "shared")) == expected
    )


def test_overlaps_match_brute_force_for_dense_and_sparse_baskets(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "FIRST_TURN", 2_000)
    densities = np.array([0.05] * 80 + [0.005] * 600)
    membership = (
        np.random.default_rng(5).random((1500, len(densities))) < densities
    ).astype(int)
    baskets = [np.flatnonzero(row).tolist() for row in membership]
    items = pa.table(
        {"item": range(1500), "baskets": baskets, "asks": np.arange(1500) % 2 == 0}
    )
    expected = {
        (2 * i, other, overlap_counts[other])
        for i, overlap_counts in enumerate(membership[::2] @ membership.T)
        for other in np.argsort(-overlap_counts, kind="stable")[:5]
        if overlap_counts[other] >= 2
    }
    actual = collect_tuples(
        overlaps.find_top_overlaps(spark.createDataFrame(items), keep=5, at_least=2)
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_co_occurrence_shuffle_scales_linearly_for_large_baskets(spark):
    def count_shuffled_rows(num_favorites: int) -> int:
        pairs_df = spark.range(2 * num_favorites).selectExpr(
            "id % 20 AS basket", "id DIV 20 AS item"
        )
        with counting_rows(spark) as row_counts:
            top_co_occurring_items(
                pairs_df.filter("xxhash64(basket, item) < 0"), k=10
            ).count()
        return row_counts["shuffled"]

    assert count_shuffled_rows(400_000) < 2.3 * count_shuffled_rows(200_000)


def test_co_occurrence_bounds_materialized_rows_for_large_baskets(
    spark, rng, monkeypatch
):
    rows = [
        (basket, item) for basket in range(20) for item in rng.sample(range(2400), 600)
    ]
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(co_occurrence, "materialize", materialize_and_record)
    assert (
        top_co_occurring_items(create_df(spark, rows, "basket", "item"), k=10).count()
        > 20_000
    )
    assert max(df.count() for df in materialized_dfs) <= 11 * 2400


def test_page_rank_matches_naive_iteration(spark, as_if_large, rng):
    edges = {
        (rng.randrange(40), rng.choice([0, rng.randrange(30)])) for _ in range(150)
    }
    neighbors = defaultdict(list)
    for left, right in edges:
        neighbors["left", left].append(("right", right))
        neighbors["right", right].append(("left", left))
    scores = dict.fromkeys(neighbors, 1.0)
    for _ in range(3):
        scores = {
            node: 0.15
            + 0.85 * sum(scores[other] / len(neighbors[other]) for other in adjacent)
            for node, adjacent in neighbors.items()
        }
    actual = bipartite_page_rank(
        create_df(spark, sorted(edges), "l", "r"), "r", "l", 3, 0.85
    )
    expected = {
        node: score for (side, node), score in scores.items() if side == "right"
    }
    assert dict(collect_tuples(actual, "r", "score")) == pytest.approx(expected)


def test_session_continues_when_gap_equals_timeout(spark):
    rows = [
        (1, second, item)
        for second, item in [(0, 1), (0, 1), (60, 2), (121, 2), (122, 2)]
    ]
    events = create_df(spark, rows, "who", "second", "item").selectExpr(
        "*", f"TIMESTAMP_NTZ '{NOW}' + second * INTERVAL 1 SECOND AS time"
    )
    timestamps = [NOW + timedelta(seconds=second) for second in (0, 60, 121, 122)]
    actual = sorted(collect_tuples(sessionize(events, "who", "time", "item", 60)))
    assert actual == [
        (1, timestamps[0], timestamps[1], 3, 2),
        (1, timestamps[2], timestamps[3], 2, 1),
    ]


def test_repeat_rows_numbers_copies_across_chunks(spark, as_if_large):
    actual = repeat_rows(
        create_df(spark, [("a", 1), ("b", 25)], "name", "n"), "n", "copy"
    )
    expected = [("a", 1), *(("b", copy) for copy in range(1, 26))]
    assert sorted(collect_tuples(actual, "name", "copy")) == expected


def test_sample_distinct_pairs_can_cover_all_pairs_of_sparse_ids(spark):
    users = KeyPool.of(create_df(spark, [(2,), (3,), (90,)], "id"), "id")
    pairs = sample_distinct_pairs(
        spark.range(21),
        SeededRandom(1, "test", "id"),
        ("u", users),
        ("p", KeyPool(7, first_id=11)),
    )
    assert sorted(collect_tuples(pairs, "u", "p")) == [
        (u, p) for u in (2, 3, 90) for p in range(11, 18)
    ]
