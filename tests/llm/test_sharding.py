"""Tests that sharding assigns each row exactly once, with a uniform, deterministic shuffle."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from gablework.llm import jobs, sharding
from gablework.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import create_documents_df, edge_case_rows
from tests.support import assert_uniform_distribution, collect_tuples


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, seed=5)
    indices = np.arange(size)
    permuted = permutation.apply(indices)
    assert (
        sorted(permuted)
        == list(indices)
        == list(permutation.apply(permuted, inverse=True))
    )


def feistel_permute(index: int, size: int, seed: int) -> int:
    """Permute one index using a scalar reference Feistel network with cycle walking."""

    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    radix = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, radix)
        for round_index in range(6):
            left, right = (
                right,
                left
                ^ splitmix64(right ^ splitmix64(splitmix64(seed) + round_index))
                % radix,
            )
        if (index := right * radix + left) < size:
            return index


def test_identical_rows_are_numbered_across_multiple_tasks(
    spark, many_slices, monkeypatch
):
    numbered_dfs = []
    number_rows = sharding.number_rows

    def spy_number_rows(*args, **kwargs):
        numbered_dfs.append(number_rows(*args, **kwargs))
        return numbered_dfs[-1]

    monkeypatch.setattr(sharding, "number_rows", spy_number_rows)
    sharded_df = assign_shards(
        spark.range(30_000).selectExpr("bigint(NULL) doc_id", "'' AS text"), 3
    )
    assert sorted(collect_tuples(sharded_df, "slot", "shard")) == [
        divmod(n, 3) for n in range(30_000)
    ]
    assert len(numbered_dfs[0].inputFiles()) == 8


def test_permutation_is_uniform_and_depends_on_seed():
    indices = np.arange(20_000)
    permuted, reseeded = (
        Permutation(len(indices), seed).apply(indices) for seed in (0, -1)
    )
    assert_uniform_distribution(zip(indices // 2000, permuted % 16), 160)
    assert_uniform_distribution(zip(indices % 16, permuted // 2000), 160)
    assert (permuted == reseeded).mean() < 0.001


def test_shard_assignment_is_invertible_regardless_of_input_order(
    spark, as_if_large, rng
):
    ids = sorted(rng.sample(range(-900, 900), 500))
    docs = create_documents_df(
        spark, [(n, "") for n in rng.sample(ids, len(ids))], partitions=5
    )
    sharded_df = assign_shards(docs, 7, seed=3)
    actual_ids, shard, slot = np.array(
        collect_tuples(sharded_df, "doc_id", "shard", "slot")
    ).T
    row_numbers = Permutation(500, 3).apply(slot * 7 + shard, inverse=True)
    assert list(np.take(ids, row_numbers)) == list(actual_ids)


def test_writes_edge_case_rows_once_with_contiguous_slots(spark, tmp_path):
    rows = edge_case_rows() + [(n, f"text {n}") for n in range(10, 300)]
    written_df = write_shards(
        create_documents_df(spark, rows), str(tmp_path / "shards"), 3
    )
    assert Counter(collect_tuples(written_df, "doc_id", "text", "kept")) == Counter(
        (*r, "kept") for r in rows
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(rows[shard::3])))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(
            write_shards(create_documents_df(spark, []), str(tmp_path / "shards"), 4)
        )
        == []
    )


def test_sharding_job_assigns_every_document(spark, corpus_dir, corpus):
    result_df = jobs.shuffled_shards(spark, corpus_dir)
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode())) for n, text in corpus
    ]
    assert sorted(collect_tuples(result_df, "doc_id", "size", "text_crc32")) == expected
    assert sorted(collect_tuples(result_df, "slot", "shard")) == [
        divmod(n, 16) for n in range(len(corpus))
    ]
    expected_positions = [
        divmod(feistel_permute(i, len(corpus), 0), 16) for i in range(len(corpus))
    ]
    assert [
        row[1:] for row in sorted(collect_tuples(result_df, "doc_id", "slot", "shard"))
    ] == expected_positions
