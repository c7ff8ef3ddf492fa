"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF).

The forward-backward algorithm computes each word's marginal probability of being toxic. Consecutive
high-probability words form the toxic spans, and the summed marginals drive the document score.
Scoring requires no shuffle. ``toxicity_training`` fits a model from document-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from gablework.llm.arrays import (
    block_slices,
    bytes_of,
    mask_to_spans,
    sizes_to_parent_indices,
    release_memory,
)
from gablework.llm.chain_crf import ChainCrf
from gablework.llm.corpus import TEXT_OR_EMPTY
from gablework.llm.optimize import chance, dot, minimize
from gablework.llm.words import Words

THRESHOLD = 0.3
# Marginals below this are left out of the sum, so length alone never makes a text toxic.
EVIDENCE_FLOOR = 0.1

_PREDICTION_SCHEMA = "score double, terms array<double>, spans array<struct<start: bigint, stop: bigint>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF ``tagger`` and the logistic ``weights`` that map its marginals to document log odds.

    The weights apply to the intercept, the log expected toxic word count and the log word count.
    """

    tagger: ChainCrf
    weights: tuple[float, ...] = (1.5, 2.0, 0.0)

    def calibrated(self, sample: DataFrame) -> ToxicityModel:
        """Return a copy calibrated on a bounded ``sample`` with ``text`` and ``toxic`` columns.

        If clean texts also contain occasional flagged words, one such word no longer makes a text
        toxic. The length weight is constrained so that length can only lower the score.
        """
        features = _prediction_column(sample.sparkSession, self, THRESHOLD)["terms"]
        rows = sorted(sample.select("toxic", features).collect())
        # Drop toxic texts that the tagger misses entirely; they would flatten the calibration curve.
        rows = [
            row for row in rows if not row[0] or row[1][1] >= np.log(EVIDENCE_FLOOR)
        ]
        is_toxic = np.array([row[0] for row in rows], bool)
        features = np.array([row[1] for row in rows]).reshape(-1, len(self.weights))

        def loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = (features * (self.weights + delta)).sum(axis=1)
            loss = np.logaddexp(0, log_odds).sum() - log_odds[is_toxic].sum()
            gradient = (features.T * (chance(log_odds) - is_toxic)).sum(axis=1)
            return loss + dot(delta, delta) / 40, gradient + delta / 20

        delta = minimize(loss_and_gradient, np.zeros(len(self.weights)))
        if delta[-1] > 0:
            features[:, -1] = 0
            delta = minimize(loss_and_gradient, np.zeros(len(self.weights)))
        return ToxicityModel(self.tagger, tuple(self.weights + delta))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``is_toxic`` and the toxic ``spans`` for each row.

    Every word in a span meets ``threshold``; ``start`` and ``stop`` are zero-based character offsets.
    A score equal to the threshold is toxic. Text that is null, empty or has no words scores 0. Each
    text is tagged in full and independently, so null ids, duplicates and empty input pass through.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model, threshold).alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        "found.score",
        f"found.score >= {threshold}D AS is_toxic",
        "found.spans",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, keeping all columns."""
    return docs.filter(
        _prediction_column(docs.sparkSession, model, threshold)["score"] < threshold
    )


def _prediction_column(
    spark: SparkSession, model: ToxicityModel, threshold: float
) -> Column:
    tagger_broadcast = spark.sparkContext.broadcast(vars(model.tagger))
    weights = model.weights

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = ToxicityModel(ChainCrf(**tagger_broadcast.value), weights)
        predictions = [
            _predict_batch(texts[rows], local_model, threshold)
            for rows in block_slices(texts)
        ]
        release_memory()
        return pa.concat_arrays(predictions)

    return predict(expr(TEXT_OR_EMPTY))


def _predict_batch(
    texts: pa.Array, model: ToxicityModel, threshold: float
) -> pa.StructArray:
    words = Words.of(texts)
    marginals = model.tagger.marginals(words)
    n_words = np.diff(words.offsets)
    doc_idx = sizes_to_parent_indices(n_words)
    evidence = (
        np.bincount(doc_idx, marginals * (marginals >= EVIDENCE_FLOOR), len(texts))
        + 1e-3
    )
    np.maximum.at(evidence, doc_idx, marginals)
    features = np.column_stack(
        [np.ones(len(texts)), np.log(evidence), np.log1p(n_words)]
    )
    scores = chance((features * model.weights).sum(axis=1)) * (n_words > 0)
    features = pa.ListArray.from_arrays(
        np.arange(0, features.size + 1, features.shape[1]), features.ravel()
    )

    span_starts, span_stops = mask_to_spans(marginals >= threshold, words.offsets)
    data, offsets = bytes_of(texts)
    byte_offsets = np.stack(
        [
            offsets[doc_idx[span_starts]],
            words.starts[span_starts],
            words.stops[span_stops - 1],
        ]
    )
    doc_start, start, stop = byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [start - doc_start, stop - doc_start], ["start", "stop"]
    )
    spans = pa.ListArray.from_arrays(np.searchsorted(span_starts, words.offsets), spans)
    return pa.StructArray.from_arrays(
        [scores, features, spans], ["score", "terms", "spans"]
    )
