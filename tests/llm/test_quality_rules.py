"""Tests that quality metrics match a Python reference and the rules filter low-quality text."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from gablework.llm import jobs
from gablework.llm.corpus import read_corpus
from gablework.llm.quality_rules import QualityRule, assess_quality, drop_low_quality
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.support import collect_tuples

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    chars = "".join(words)
    n_symbols = sum(char in "#*$%&|<>" for char in chars)
    return (
        doc_id,
        len(words),
        len(chars),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_counts(spark, rng):
    fragments = [
        "a",
        "b",
        "A",
        "🙂",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        " ",
        "\x85",
    ]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(400)
    ]
    rows.append((400, "a b " * 200_000))
    actual = collect_tuples(
        assess_quality(create_documents_df(spark, rows)), *COUNT_COLUMNS
    )
    assert Counter(actual) == Counter(expected_counts(*row) for row in rows)


def test_each_rule_flags_only_its_own_violation(spark, rng):
    # Synthetic texts that each violate exactly one rule.
    words = generate_text(rng, 200).split()
    violations = {
        "too_short": " ".join(words[:49]),
        "repeated_words": " ".join(words[:40] * 2),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": " | ".join(words),
        "exclamations": " ".join(
            f"{word}!" if len(word) > 3 else word for word in words
        ),
        "capitals": " ".join(words).upper(),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": " ".join(words) + "\nmenu" * 9,
        "short_lines": "\n".join(words),
    }
    docs = create_documents_df(
        spark, list(enumerate([" ".join(words[:50]), *violations.values()]))
    )
    actual = sorted(
        collect_tuples(assess_quality(docs), "doc_id", "failed_rules", "kept")
    )
    assert actual == [
        (0, [], True),
        *((n, [name], False) for n, name in enumerate(violations, 1)),
    ]
    assert collect_tuples(drop_low_quality(docs)) == collect_tuples(
        docs.filter("doc_id = 0")
    )


def test_ratio_rule_accepts_boundary_value_and_empty_text(spark):
    docs = create_documents_df(spark, [(1, "# a b"), (2, "# a"), (3, None)])
    rules = [QualityRule("few_symbols", "n_symbols", per="n_words", at_most=1 / 3)]
    assert sorted(collect_tuples(drop_low_quality(docs, rules), "doc_id")) == [
        (1,),
        (3,),
    ]
    assert drop_low_quality(docs, []).count() == 3
    assert collect_tuples(assess_quality(create_documents_df(spark, []))) == []


def test_quality_job_runs_in_one_native_pass_and_matches_labels(
    spark, corpus_dir, corpus
):
    result_df = jobs.quality_verdicts(spark, corpus_dir)
    for df in (result_df, drop_low_quality(read_corpus(spark, corpus_dir))):
        plan = get_executed_plan(df).partition("FileScan")[0]
        assert (
            "Exchange" not in plan
            and "Python" not in plan
            and plan.count("flatten(") == 1
        )
    expected = [expected_counts(*row) for row in corpus]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected]
    assert sorted(collect_tuples(result_df, *COUNT_COLUMNS, "base_failed")) == expected
    kept_by_id = dict(
        collect_tuples(result_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    assert all(
        kept_by_id[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in kept_by_id
    )
