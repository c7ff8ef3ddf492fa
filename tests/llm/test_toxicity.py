"""Tests that the CRF tagger matches brute force, finds toxic spans and generalises to new text."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gablework.llm import jobs
from gablework.llm.chain_crf import (
    ChainCrf,
    Features,
    forward_backward,
    extract_word_features,
)
from gablework.llm.crf_training import fit_chain_crf
from gablework.llm.toxicity import (
    EVIDENCE_FLOOR,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from gablework.llm.toxicity_training import train_toxicity
from gablework.llm.words import Words
from tests.llm.support import create_documents_df, edge_case_rows, generate_text
from tests.support import collect_dicts, collect_tuples

# Synthetic placeholders for offensive words.
TOXIC_WORDS = ["grobnik", "zwörgel"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").selectExpr(
        "*", "'' AS text"
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    sentences = [
        ["the", TOXIC_WORDS[0], "of"],
        ["a", *TOXIC_WORDS],
        [TOXIC_WORDS[1]],
        ["the", "home", "of", "a"],
    ] * 20
    rows = [
        (" ".join(words), [i for i, word in enumerate(words) if word in TOXIC_WORDS])
        for words in sentences
    ]
    train_df = spark.createDataFrame(rows, "text string, tagged array<bigint>")
    return ToxicityModel(fit_chain_crf(train_df))


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_forward_backward_matches_brute_force(length):
    scores = np.random.default_rng(length).normal(0, 3, length)
    has_transition = np.ones(length + 1, bool)
    has_transition[[0, length // 3, length]] = False
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    tagged_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1] * has_transition[1:-1]
    weights = np.exp(tag_sequences @ scores + 1.5 * tagged_pairs.sum(axis=1))
    marginals, pair_marginals, log_terms = forward_backward(scores, has_transition, 1.5)
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pair_marginals == pytest.approx(weights @ tagged_pairs / weights.sum())
    assert log_terms.sum() == pytest.approx(np.log(weights.sum()))


def test_scores_and_gradients_match_brute_force(spark):
    text = "grobnik grobniks, the zwörgel grobnik of"
    true_tags = np.array([1, 0, 0, 1, 1, 0], bool)
    words = Words.of(pa.array([text]))
    features = Features.of(
        words, np.unique(extract_word_features(words.forms.dictionary))
    )
    keys = np.unique(features.hashes)
    tag_sequences = np.array(list(product([0, 1], repeat=6)))
    params = np.append(np.random.default_rng(4).normal(0, 1, len(keys)), [-2, 0.7])

    def compute_probabilities(theta: np.ndarray) -> np.ndarray:
        scores = theta[np.searchsorted(keys, features.hashes)].sum(axis=0) + theta[-2]
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ scores + theta[-1] * pair_counts)
        return weights / weights.sum()

    def compute_loss(theta: np.ndarray) -> float:
        return -np.log(
            compute_probabilities(theta)[
                (tag_sequences == true_tags).all(axis=1)
            ].item()
        )

    tagger = ChainCrf(keys, params[:-2], *params[-2:])
    marginals = compute_probabilities(params) @ tag_sequences
    numerical_gradient = [
        (compute_loss(params + d) - compute_loss(params - d)) / 2e-6
        for d in 1e-6 * np.eye(len(params))
    ]
    actual_loss, gradient = tagger.loss_and_gradient(features, true_tags)
    assert actual_loss == pytest.approx(
        compute_loss(params)
    ) and gradient == pytest.approx(numerical_gradient, abs=1e-6)
    conditional_marginals = marginals / (1 - compute_probabilities(params)[0])
    assert tagger.marginals(words, given_a_span=True) == pytest.approx(
        conditional_marginals
    )
    odds = (
        np.exp(-1) * (marginals[marginals >= EVIDENCE_FLOOR].sum() + 1e-3) ** 2 / 7**0.5
    )
    scored_df = score_toxicity(
        create_documents_df(spark, [(1, text)]), ToxicityModel(tagger, (-1, 2, -0.5))
    )
    assert collect_tuples(scored_df, "score") == [(pytest.approx(odds / (1 + odds)),)]


def test_trains_on_full_texts_and_learns_context_dependent_toxicity(spark, rng):
    def generate_page(*phrases: str) -> str:
        return " ".join(
            f"{generate_text(rng, rng.randrange(20, 200))} {phrase}"
            for phrase in phrases
        )

    rows = [
        (n, generate_page("cold", "fish", "cold fish" if n < 50 else "fish cold"))
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n < 50)) for n, _ in rows])
    trained_model = train_toxicity(create_documents_df(spark, rows), labels_df)
    assert trained_model.tagger.words_fitted == sum(
        len(text.split()) for _, text in rows
    )
    unseen_texts = [
        generate_page("fish", "Cold fish", "cold"),
        generate_page("fish", "fish cold", "cold", "fish"),
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(unseen_texts))), trained_model
    )
    toxic_row, clean_row = collect_dicts(scored_df.orderBy("doc_id"))
    assert [
        unseen_texts[0][span["start"] : span["stop"]] for span in toxic_row["spans"]
    ] == ["Cold fish"]
    assert (
        toxic_row["is_toxic"] and not clean_row["is_toxic"] and not clean_row["spans"]
    )


def test_spans_use_character_offsets_and_edge_cases_are_scored(spark, model, rng):
    toxic_text = f"🙂 é “Grobnik ZWÖRGEL”, {generate_text(rng, 50_000)} grobnik"
    docs = create_documents_df(spark, [*edge_case_rows(), (99, toxic_text)])
    actual = collect_dicts(score_toxicity(docs, model))
    assert Counter(row["doc_id"] for row in actual) == Counter(
        n for (n,) in collect_tuples(docs, "doc_id")
    )
    (toxic_row,) = [row for row in actual if row["is_toxic"] or row["spans"]]
    assert [toxic_text[s["start"] : s["stop"]] for s in toxic_row["spans"]] == [
        "Grobnik ZWÖRGEL",
        "grobnik",
    ]
    assert 0.9 < toxic_row["score"] <= 1
    assert [row["score"] for row in actual if row["doc_id"] in (1, 2, 3)] == [0, 0, 0]
    clean_df = docs.where("doc_id IS DISTINCT FROM 99")
    assert Counter(collect_tuples(drop_toxic(docs, model))) == Counter(
        collect_tuples(clean_df)
    )


def test_tags_only_toxic_words_despite_near_duplicates_and_noisy_labels(spark, rng):
    rows = [
        (n, f"{generate_text(rng, 30)} {TOXIC_WORDS[n % 2] * (n < 70)}")
        for n in range(10, 300)
    ]
    duplicate_text = f"{generate_text(rng, 200)} bystander {TOXIC_WORDS[0]}"
    rows += [(n, f"{duplicate_text} {n}") for n in range(300, 340)]
    label_rows = [(n, int(not 70 <= n < 300)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (6, 0),
        (10, 0),
    ]
    docs = create_documents_df(spark, edge_case_rows() + rows)
    texts = dict(rows)
    actual = collect_dicts(
        score_toxicity(
            docs, train_toxicity(docs, labels(spark, label_rows), max_clean=200)
        )
    )
    spans = {
        texts[row["doc_id"]][s["start"] : s["stop"]]
        for row in actual
        for s in row["spans"]
    }
    assert spans == set(TOXIC_WORDS)
    assert {row["doc_id"] for row in actual if row["is_toxic"]} == {
        *range(10, 70),
        *range(300, 340),
    }


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_model = train_toxicity(create_documents_df(spark, []), labels(spark, []))
    assert (
        collect_tuples(score_toxicity(create_documents_df(spark, []), empty_model))
        == []
    )
    assert collect_tuples(
        score_toxicity(create_documents_df(spark, [(1, None)]), empty_model)
    ) == [(1, 0, False, [])]
    assert drop_toxic(
        create_documents_df(spark, edge_case_rows()), empty_model
    ).count() == len(edge_case_rows())


def test_toxicity_job_is_accurate_on_held_out_labels(spark, tmp_path):
    source_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    ground_truth = pq.read_table(f"{source_dir}/labels.parquet").to_pandas()
    held_out = np.array(
        [zlib.crc32(str(n).encode()) % 4 == 2 for n in ground_truth.doc_id]
    )
    # Flip the held-out labels so that any leakage into training would reduce accuracy.
    ground_truth.assign(toxic=ground_truth.toxic ^ held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    results = ground_truth.merge(
        jobs.toxicity_scores(spark, str(tmp_path)).toArrow().to_pandas()
    )
    assert list(results.held_out) == list(held_out)
    assert (
        list(results.predicted) == list(results.score >= 0.3)
        and results.score.between(0, 1).all()
    )
    # 5% of the documents labelled toxic are garbled and no longer contain an offensive word.
    assert results.predicted[held_out & (results.toxic == 1)].mean() >= 0.95
    assert (
        results.predicted[
            held_out & (results.toxic == 1) & (results.quality == 1)
        ].mean()
        > 0.98
    )
    assert results.predicted[held_out & (results.toxic == 0)].mean() < 0.005
