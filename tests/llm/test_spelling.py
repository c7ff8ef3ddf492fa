"""Tests that automaton composition finds the same word pairs as brute force, without duplicates."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, product

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gablework.llm import jobs, spelling
from gablework.llm.automata import Acceptor, find_one_edit_pairs
from gablework.llm.spelling import (
    group_variants,
    find_similar_word_pairs,
    extract_word_occurrences,
)
from tests.llm.support import ascii_lower, create_documents_df, edge_case_rows
from tests.support import assert_same_table, collect_tuples


def is_near(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(longer) - len(shorter) > 1 or first == second:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force_groups(counts: Counter) -> list[tuple]:
    """Compute the expected variant groups from word counts by comparing all word pairs."""
    vocab = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    neighbors = {word: [] for word in vocab}
    for first, second in combinations(vocab, 2):
        if (first[0] == second[0] or first[-1] == second[-1]) and is_near(
            first, second
        ):
            neighbors[first].append(second)
            neighbors[second].append(first)
    top_neighbor = {
        word: min(candidates, key=lambda w: (-vocab[w], w))
        for word, candidates in neighbors.items()
        if candidates
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if vocab[other] >= 2 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            vocab.get(parents.get(word)),
        )
        for word, n in sorted(vocab.items())
    ]


def build_acceptor(*word_lists: list[str]) -> Acceptor:
    words = [word for word_list in word_lists for word in word_list]
    symbols = np.array(list(map(ord, "".join(words))))
    lengths = np.array(list(map(len, words)))
    return Acceptor.of(symbols, lengths, np.cumsum([0, *map(len, word_lists[:-1])]))


def word_list_strategy(length: int):
    word_sets = st.sets(
        st.text("abc", min_size=length, max_size=length), min_size=1, max_size=40
    )
    return word_sets.map(lambda words: sorted(f"{word}." for word in words))


@given(word_list_strategy(3), word_list_strategy(4))
def test_acceptor_is_minimal_and_composition_matches_brute_force(shorter, longer):
    word_lists = [shorter, longer]
    acceptor = build_acceptor(shorter, longer)
    suffix_sets = {
        frozenset(
            other[prefix_len:]
            for other in words
            if other[:prefix_len] == word[:prefix_len]
        )
        for words in word_lists
        for word in words
        for prefix_len in range(len(word) + 1)
    }
    assert len(acceptor.height) == len(suffix_sets)
    pairs = find_one_edit_pairs(acceptor, acceptor.initial[[0, 0]], acceptor.initial)
    candidate_pairs = [*combinations(shorter, 2), *product(shorter, longer)]
    actual = sorted(
        (shorter[left], word_lists[list_index][right])
        for list_index, left, right in pairs.T
    )
    assert actual == sorted(pair for pair in candidate_pairs if is_near(*pair))


def test_oversized_partitions_are_split_without_losing_pairs(spark, rng, monkeypatch):
    monkeypatch.setattr(spelling, "PARTITION_WORDS", 30)
    monkeypatch.setattr(spelling, "BATCH_WORDS", 500)
    stems = {"".join(rng.choices("aé🙂", k=rng.randint(0, 6))) for _ in range(900)}
    words = (
        stems
        | {f"international{stem}" for stem in stems}
        | {f"{stem} 1 0" for stem in stems}
    )
    vocabulary_df = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n bigint"
    )
    actual = Counter(
        map(
            frozenset,
            collect_tuples(find_similar_word_pairs(vocabulary_df), "word", "other"),
        )
    )
    assert actual == Counter(
        frozenset(pair) for pair in combinations(words, 2) if is_near(*pair)
    )
    entries_df, max_entries = spelling._assign_partitions(vocabulary_df)
    sizes = Counter(collect_tuples(entries_df, "partition"))
    assert max(sizes.values()) <= 30 and sizes.total() <= max_entries < 12 * len(words)


def test_group_variants_handles_edge_cases_ties_and_chains(spark):
    chain = ["house", "mouse", "moose", "goose", "geese", "geeses"]
    counts = {word: 3 * 2**i for i, word in enumerate(chain)}
    counts |= {"tiedä": 6, "TIEDz": 6, "tiedÄ": 3, "tieds": 4, "rare×": 2, "four": 9}
    counts |= {
        "y" * 700: 3,
        "y" * 701: 7,
        "y" * 300 + "x" + "y" * 399: 3,
        "z" * 70_000: 3,
    }
    rows = [row for row in edge_case_rows() if row[0] != 4]
    rows += [(None, f"{word}, ") for word, n in counts.items() for _ in range(n)]
    word_lists = (
        re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text or "")) for _, text in rows
    )
    expected = brute_force_groups(
        Counter(word for words in word_lists for word in words)
    )
    assert ("house", "mouse", "goose", 3, 1, 6) in expected
    assert ("tiedÄ", "tiedz", "tiedz", 3, 3, 6) in expected
    assert (
        sorted(
            collect_tuples(
                group_variants(
                    extract_word_occurrences(create_documents_df(spark, rows))
                )
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    assert (
        collect_tuples(
            group_variants(extract_word_occurrences(create_documents_df(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError, match="each other's form"):
        group_variants(
            extract_word_occurrences(create_documents_df(spark, [])), dominance=1
        )


def test_spelling_job_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.sql(jobs.SPELLING_VARIANTS_SQL).to_arrow_table()
    assert_same_table(jobs.spelling_variants(spark, corpus_dir).toArrow(), expected)
