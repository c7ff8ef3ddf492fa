"""Tests for exact and line-level deduplication against brute-force and SQL references."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

from gablework.llm import exact_dedup, jobs
from gablework.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from gablework.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.support import (
    ascii_lower,
    create_documents_df,
    nulls_last,
    edge_case_rows,
    get_executed_plan,
)
from tests.support import assert_same_table, collect_tuples


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.exact_copies, jobs.EXACT_COPIES_SQL),
        (jobs.repeated_lines, jobs.REPEATED_LINES_SQL),
    ],
    ids=["exact", "lines"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, statement):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.sql(statement).to_arrow_table()
        assert_same_table(job(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize("choose, fan_in", [(min, 2), (max, 4)])
def test_keeps_one_row_per_duplicate_group(spark, as_if_large, rng, choose, fan_in):
    rows = edge_case_rows() + [
        (n, rng.choice(["hot", str(rng.randrange(99))])) for n in range(10, 400)
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        keep_id = choose((n for n in ids if n is not None), default=None)
        expected.update(
            (n, keep_id, len(ids), i == ids.index(keep_id)) for i, n in enumerate(ids)
        )
    actual_df = mark_exact_copies(
        create_documents_df(spark, rows), choose is max, fan_in
    )
    assert (
        Counter(collect_tuples(actual_df, "doc_id", "keep_id", "group_size", "kept"))
        == expected
    )


def test_tree_aggregate_merges_pairwise_and_detects_digest_collisions(spark):
    entries_df = spark.range(40).selectExpr(
        "X'ABCDEF' AS digest",
        "1 AS n_bytes",
        "id % 2 AS text_hash",
        "struct(id AS address) AS identifier",
    )
    merged_df = exact_dedup._tree_aggregate(entries_df, fan_in=2)
    assert get_executed_plan(merged_df).count(
        "Exchange"
    ) == 4 and "HashAggregate" not in get_executed_plan(merged_df)
    actual = sorted(
        collect_tuples(merged_df.select("holder", "smallest.address", "copies"))
    )
    assert actual == [(0xAB >> 5, 0, 20), (0xAB >> 5, 1, 20)]


def test_hash_collision_between_different_texts_raises(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_DIGEST", "X'ABCDEF'")
    monkeypatch.setattr(exact_dedup, "TEXT_HASH", "xxhash64(left(text, 1))")
    with pytest.raises(RuntimeError, match="different texts"):
        mark_exact_copies(create_documents_df(spark, [(1, "ab"), (2, "ac")]))


def test_exact_dedup_keeps_distinct_texts_and_preserves_schema(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    deduplicated_df = drop_exact_copies(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    texts = [text or "" for (text,) in collect_tuples(deduplicated_df, "text")]
    assert sorted(texts) == sorted({text or "" for _, text in edge_case_rows()})


def deduplicate_lines(rows):
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_duplicate_lines_are_kept_only_in_first_document(spark, as_if_large, rng):
    variants = [
        "all rights kept",
        " ALL Rights kept\r",
        "all rights kept ",
        "ÉÉÉÉÉÉÉÉÉÉ",
    ]
    variants += ["éééééééééé", "ninechars", "  ninechars ", ""]

    def generate_document(n_lines: int) -> str:
        lines = [
            rng.choice([rng.choice(variants), f"own line {rng.random()}"])
            for _ in range(9)
        ]
        lines += [f"rare line {rng.randrange(90_000)}" for _ in range(n_lines)]
        return "\n".join(rng.sample(lines, len(lines)))

    rows = edge_case_rows() + [
        (n, generate_document(rng.choice([0, 0, 0, 54, 55, 56, 700])))
        for n in range(10, 250)
    ]
    actual = collect_tuples(drop_repeated_lines(create_documents_df(spark, rows)))
    assert Counter(actual) == Counter(deduplicate_lines(rows))


def test_keep_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [f"line number {n}" for n in range(500)]
    docs_df = create_documents_df(spark, [(1, lines[130]), (2, "\n".join(lines))])
    assert collect_tuples(build_keep_bitmaps(docs_df), "doc_id", "keep") == [
        (2, [{"word": 2, "bits": ~0b100}])
    ]


@pytest.mark.parametrize(
    "operator", [mark_exact_copies, drop_exact_copies, drop_repeated_lines]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_tuples(operator(create_documents_df(spark, []))) == []
