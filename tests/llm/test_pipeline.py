"""Tests that each pipeline stage drops the expected rows and leaves the rest unchanged."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.support import create_documents_df, edge_case_rows, generate_text
from tests.support import read_published_rows, collect_tuples


def write_corpus(spark, data_dir, rows, labels) -> str:
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_filters_previous_stage_output(spark, rng, tmp_path):
    clean_docs = {n: generate_text(rng, 120) for n in range(100, 300)}
    # The toxic term is made up for the test.
    toxic_docs = {n: f"{generate_text(rng, 120)} grobnik" for n in range(300, 340)}
    duplicate_docs = {
        400: clean_docs[100],
        401: f"{clean_docs[101]} indeed",
        402: f"{clean_docs[100]} too",
    }
    rows = [
        *edge_case_rows(),
        *clean_docs.items(),
        *toxic_docs.items(),
        *duplicate_docs.items(),
    ]
    labels = [(n, int(n in toxic_docs)) for n in range(120, 330)]
    data_dir = write_corpus(spark, tmp_path, rows, labels)
    output = f"{tmp_path}/out"
    packed_df = corpus_pipeline.run(spark, data_dir, output)

    remaining_rows, dropped_ids = (
        Counter(collect_tuples(create_documents_df(spark, rows))),
        {},
    )
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        stage_rows = Counter(
            tuple(row.values())
            for row in read_published_rows(spark, f"{output}/{stage}")
        )
        assert stage_rows <= remaining_rows
        dropped_ids[stage], remaining_rows = (
            Counter(row[0] for row in (remaining_rows - stage_rows).elements()),
            stage_rows,
        )
    assert dropped_ids == {
        "toxicity": Counter(toxic_docs.keys()),
        "quality_rules": Counter([1, 2, 3, 5, 7, None, -1, -(2**63), 2**63 - 1]),
        "exact_dedup": Counter([6, None, 100]),
        "jaccard_join": Counter([401, 402]),
    }
    packed_doc_ids = Counter(collect_tuples(packed_df.filter("start = 0"), "doc_id"))
    assert packed_doc_ids == Counter(row[:1] for row in remaining_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
