"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gablework.llm import jaccard_join, jobs, segment_index, shingles, verification
from gablework.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from gablework.llm.parcels import PARCEL_SCHEMA, RecordPartitioner
from gablework.llm.segment_index import (
    Similarity,
    allocate_budgets,
    build_index_entries,
)
from gablework.operators.frames import aggregate_by
from gablework.sources.scratch import materialize
from tests.llm.support import (
    ascii_lower,
    create_documents_df,
    nulls_last,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_dicts, collect_tuples


def get_shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(shingle_sets, threshold_percent):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield i, j


def brute_force_groups(rows, similarity=Similarity()):
    shingle_sets = [get_shingles(text, similarity.width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in find_similar_pairs(shingle_sets, similarity.percent):
        merged_group = groups[i] | groups[j]
        for index in merged_group:
            groups[index] = merged_group
    return Counter(
        (
            doc_id,
            len(shingle_set),
            min((rows[index][0] for index in group), key=nulls_last),
            len(group),
        )
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    )


def collect_groups(groups_df):
    return Counter(
        collect_tuples(groups_df, "doc_id", "n_shingles", "component_id", "group_size")
    )


def apply_random_edits(rng, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"w{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_similar_texts(rng) -> list[str]:
    """Generate texts above and below the similarity threshold.

    Includes chains of edits, truncated texts, and many texts that share one passage.
    """
    texts, shared_passage = [], generate_text(rng, 90)
    for size in (1, 4, 5, 7, 8, 12, 20, 33, 60, 100, 180, 400):
        variants = [generate_text(rng, size)]
        for _ in range(7):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), 1 + size // 40)
            )
        texts += variants + [
            " ".join(variants[0].split()[: size * twentieths // 20 + 1])
            for twentieths in (14, 15)
        ]
    return texts + [
        f"{shared_passage} {generate_text(rng, rng.randrange(5, 50))}"
        for _ in range(40)
    ]


def get_posting_lists(spark, texts, similarity) -> dict[tuple[int, bool], set[int]]:
    """Return the posting list ids for each text, keyed by ``(text index, is_probe)``."""
    sizes = [len(get_shingles(text, similarity.width)) for text in texts]
    table = pa.table(
        {"set_id": range(len(texts)), "text": texts, "size": sizes, "shared": sizes}
    )
    list_ids = defaultdict(set)
    for entry in collect_dicts(
        build_index_entries(spark.createDataFrame(table), similarity)
    ):
        list_ids[entry["set_id"], entry["is_probe"]].add(entry["list_id"])
    return list_ids


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(1, 50), Similarity(2, 100)]
)
def test_every_similar_pair_shares_a_posting_list(spark, rng, monkeypatch, similarity):
    monkeypatch.setattr(segment_index, "BATCH_SHINGLES", 3000)
    texts = [text for text in generate_similar_texts(rng) if text]
    shingle_sets = [get_shingles(text, similarity.width) for text in texts]
    sizes = [len(shingle_set) for shingle_set in shingle_sets]
    list_ids = get_posting_lists(spark, texts, similarity)
    pairs = [
        sorted(pair, key=sizes.__getitem__)
        for pair in find_similar_pairs(shingle_sets, similarity.percent)
    ]
    assert len(pairs) > 20
    assert all(
        list_ids[smaller, False] & list_ids[larger, True] for smaller, larger in pairs
    )


def test_groups_match_brute_force_on_edge_cases_and_near_threshold_pairs(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 100_000)
    rows = edge_case_rows() + list(enumerate(generate_similar_texts(rng), 10))
    rows += [(900, "a b c d e f g h"), (901, "A b  c d e f\ng"), (902, "a b c d e f")]
    expected = brute_force_groups(rows)
    assert expected[901, 3, 900, 2] == expected[902, 2, 902, 1] == 1
    assert (
        collect_groups(find_near_duplicate_groups(create_documents_df(spark, rows)))
        == expected
    )


def test_tiled_join_connects_large_group_with_few_edges(spark, rng, monkeypatch):
    original = generate_text(rng, 150)
    edge_counts = []
    rows = [
        (n, apply_random_edits(rng, original, rng.randrange(1, 6))) for n in range(600)
    ]

    def verified_links_spy(*args):
        edges_df = materialize(verification.verified_links(*args))
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(jaccard_join, "verified_links", verified_links_spy)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_ENTRY", 0)
    monkeypatch.setattr(verification, "TILE_SHINGLES", 9000)
    assert collect_groups(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_groups(rows)
    all_edges = find_similar_pairs([get_shingles(text, 5) for _, text in rows], 75)
    assert len(edge_counts) > 2 and sum(edge_counts) < len(list(all_edges)) / 20


def generate_templated_pages(n_pages: int) -> list[tuple[int, str]]:
    """Generate pages that share a template but stay below the similarity threshold.

    Every other page also gets a near-duplicate.
    """
    rng = random.Random(2)
    template = generate_text(rng, 244)
    pages = [f"{template} {generate_text(rng, 60)}" for _ in range(n_pages)]
    return list(
        enumerate(pages + [apply_random_edits(rng, page, 3) for page in pages[::2]])
    )


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rows = generate_templated_pages(3000)
    tile_sizes = []

    def verified_links_spy(candidates_df, *args):
        members_df = candidates_df.select("tile", "is_anchor", "member").distinct()
        count_exprs = ["count_if(is_anchor)", "count_if(NOT is_anchor)"]
        tile_sizes.extend(
            collect_tuples(
                aggregate_by(members_df, ["tile"], *count_exprs).drop("tile")
            )
        )
        return verification.verified_links(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "verified_links", verified_links_spy)
    actual = sorted(
        collect_tuples(
            find_near_duplicate_groups(create_documents_df(spark, rows)),
            "doc_id",
            "component_id",
        )
    )
    assert actual == [(n, n if n < 3000 else 2 * (n - 3000)) for n, _ in rows]
    assert sum(
        n_anchors + n_candidates for n_anchors, n_candidates in tile_sizes
    ) < 6 * len(rows)
    assert (
        sum(n_anchors * n_candidates for n_anchors, n_candidates in tile_sizes)
        < len(rows) ** 2 / 100
    )


def test_groups_connected_by_shared_template_match_brute_force(spark, rng):
    rows = generate_templated_pages(200)
    template = " ".join(rows[0][1].split()[:244])
    rows += [
        (1000 + n, f"{template} {generate_text(rng, n)}") for n in range(25, 70, 3)
    ]
    expected = brute_force_groups(rows)
    assert max(size for *_, size in expected) == 11
    assert (
        collect_groups(find_near_duplicate_groups(create_documents_df(spark, rows)))
        == expected
    )


def test_job_matches_brute_force(spark, corpus_dir, corpus):
    assert collect_groups(jobs.near_copies(spark, corpus_dir)) == brute_force_groups(
        corpus
    )


def test_near_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    dropped_ids = Counter(collect_tuples(docs_df, "doc_id")) - Counter(
        collect_tuples(deduplicated_df, "doc_id")
    )
    assert dropped_ids == {(6,): 1, (None,): 1, (-1,): 1}


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (None, ""), (1, "")]], ids=["none", "blank"]
)
def test_empty_or_blank_input_has_no_near_duplicates(spark, rows):
    assert collect_groups(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_groups(rows)


def test_large_group_does_not_probe_unrelated_sets(spark, rng):
    original = generate_text(rng, 150)
    texts = [apply_random_edits(rng, original, 2) for _ in range(500)] + [
        generate_text(rng, 150) for _ in range(60)
    ]
    list_ids = get_posting_lists(spark, texts, Similarity())
    probed_lists = set().union(*(list_ids[member, True] for member in range(500)))
    assert probed_lists and all(
        probed_lists.isdisjoint(list_ids[other, False]) for other in range(500, 560)
    )


def test_budget_allocation_avoids_long_posting_lists():
    set_indices = np.array([0, 0, 0, 1, 1])
    exact_costs = np.array([900, 0, 1, 5, 0])
    deletion_costs = np.array([0, 70, 0, 0, 0])
    assert allocate_budgets(
        set_indices, exact_costs, deletion_costs, np.array([3, 2])
    ).tolist() == [0, 1, 2, 0, 2]


def test_multi_stage_shuffle_routes_records_to_their_buckets(spark):
    partitioner = RecordPartitioner({"number": "<i8"}, buckets=23, fan_out=3)

    def pack_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield from partitioner.pack(numbers % 23, number=numbers).to_batches()

    def unpack_bucket(key, packed_records):
        numbers = partitioner.unpack(packed_records)["number"]
        return pa.table(
            {"number": numbers.copy(), "bucket": [key[0].as_py()] * len(numbers)}
        )

    grouped = partitioner.deliver(
        spark.range(0, 500, 1, 4).mapInArrow(pack_batches, PARCEL_SCHEMA)
    )
    actual = collect_tuples(
        grouped.applyInArrow(unpack_bucket, "number bigint, bucket bigint")
    )
    assert sorted(actual) == [(n, n % 23) for n in range(500)]


def test_single_map_task_balances_records_across_intermediate_partitions(spark):
    partitioner = RecordPartitioner({"number": "<i8"}, buckets=24, fan_out=16)

    def pack_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield from partitioner.pack(numbers % 24, number=numbers).to_batches()

    packed_df = spark.range(0, 2400, 1, 1).mapInArrow(pack_batches, PARCEL_SCHEMA)
    record_counts = collect_tuples(
        aggregate_by(packed_df, ["address"], "sum(length(payload)) DIV 12 AS n"), "n"
    )
    assert record_counts == [(200,)] * 12
