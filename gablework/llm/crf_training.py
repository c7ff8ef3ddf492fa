"""Train a linear-chain CRF on full texts, aggregating gradients on the executors.

Texts are converted to feature blocks once. Each optimiser step then scans those blocks: every task
runs forward-backward over its blocks and returns a single vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gablework.llm.arrays import blocks, sizes_to_parent_indices
from gablework.llm.chain_crf import (
    N_WORD_FEATURES,
    ChainCrf,
    Features,
    extract_word_features,
)
from gablework.llm.corpus import total_text_bytes
from gablework.llm.optimize import chance, dot, minimize
from gablework.llm.words import Words
from gablework.operators.frames import aggregate_by
from gablework.sources.scratch import materialize, scratch_scope

_BLOCK_BYTES = 2**19
# Prior log odds: without evidence, a word is far more likely to be outside a span.
_PRIOR_BIAS = -8.0
# The bias affects every word, so it is updated in smaller steps than the feature weights.
_BIAS_SCALE = 0.2
# Sum gradients in fixed point at this resolution so the result is independent of task order.
_QUANTIZATION_STEP = 2.0**-28

_FEATURE_COLUMNS = [f"feature_{kind}" for kind in range(N_WORD_FEATURES + 2)]
_BLOCK_SCHEMA = ", ".join(
    f"{name} array<bigint>"
    for name in ("offsets", "places", "inside", *_FEATURE_COLUMNS)
)


def fit_chain_crf(
    labelled: DataFrame, l2_penalty: float = 0.1, steps: int = 12
) -> ChainCrf:
    """Fit a CRF by maximum likelihood with L2 regularisation.

    ``labelled`` is a bounded sample with columns ``text`` and ``tagged``, the sorted zero-based
    indices of the words inside a span. Weights are learned for tagged words, words that share a
    prefix with them, and bigrams of a tagged word that occur at least twice.
    """
    with scratch_scope(labelled.sparkSession):
        feature_blocks = materialize(
            _build_feature_blocks(labelled, _collect_tagged_feature_keys(labelled))
        )
        n_words = (
            feature_blocks.selectExpr("sum(element_at(offsets, -1))").collect()[0][0]
            or 0
        )
        keys, initial_params = _fit_unigram_model(feature_blocks, n_words, l2_penalty)

        def build_model(params: np.ndarray) -> ChainCrf:
            bias = _PRIOR_BIAS + _BIAS_SCALE * params[-2]
            return ChainCrf(keys, params[:-2], bias, params[-1], n_words)

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _compute_loss_and_gradient(
                feature_blocks, build_model(params)
            )
            gradient[-2] *= _BIAS_SCALE
            return (
                loss + l2_penalty * dot(params, params) / 2,
                gradient + l2_penalty * params,
            )

        return build_model(
            minimize(loss_and_gradient, initial_params, steps)
            if len(keys)
            else initial_params
        )


def _collect_tagged_feature_keys(labelled: DataFrame) -> np.ndarray:
    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words.of(block["text"])
            tagged_words = words.forms.take(
                _tagged_positions(words, block["tagged"])
            ).dictionary_decode()
            yield pa.record_batch(
                {
                    "key": extract_word_features(tagged_words.unique())
                    .ravel()
                    .view(np.int64)
                }
            )

    keys = (
        labelled.filter("size(tagged) > 0")
        .mapInArrow(extract_keys, "key bigint")
        .distinct()
    )
    return np.sort(keys.toArrow()["key"].to_numpy().view(np.uint64))


def _tagged_positions(words: Words, tagged: pa.ListArray) -> np.ndarray:
    text_indices = sizes_to_parent_indices(
        tagged.value_lengths().fill_null(0).to_numpy()
    )
    return words.offsets[text_indices] + tagged.flatten().to_numpy()


def _build_feature_blocks(labelled: DataFrame, keys: np.ndarray) -> DataFrame:
    def featurize_block(texts: pa.Table) -> pa.Table:
        (texts,) = texts.sort_by("text").combine_chunks().to_batches()
        features = Features.of(words := Words.of(texts["text"]), keys)
        labels = np.isin(features.places, _tagged_positions(words, texts["tagged"]))
        columns = [words.offsets, features.places, labels, *features.hashes]
        names = ["offsets", "places", "inside", *_FEATURE_COLUMNS]
        return pa.table([[column.astype(np.int64)] for column in columns], names)

    block_expr = f"pmod(xxhash64(text), {total_text_bytes(labelled) // _BLOCK_BYTES + 1}) AS block"
    bucketed = labelled.selectExpr("text", "tagged", block_expr)
    return bucketed.groupBy("block").applyInArrow(featurize_block, _BLOCK_SCHEMA)


def _fit_unigram_model(
    feature_blocks: DataFrame, n_words: int, l2_penalty: float
) -> tuple:
    """Fit a unigram model and return all sorted feature keys and the CRF's initial parameters.

    This warm start needs only per-word counts and reduces the number of passes over the full texts.
    """
    occurrences = feature_blocks.selectExpr(
        f"inline(arrays_zip(inside, {', '.join(_FEATURE_COLUMNS)}))"
    )
    word_columns = _FEATURE_COLUMNS[:N_WORD_FEATURES]
    bigram_expr = f"explode(array({', '.join(_FEATURE_COLUMNS[N_WORD_FEATURES:])}))"
    counts = aggregate_by(
        occurrences, word_columns, "count(*) AS n", "sum(inside) AS inside"
    )
    bigrams = occurrences.join(
        counts.filter("inside > 0"), word_columns, "semi"
    ).selectExpr(f"{bigram_expr} AS key")
    repeated_bigrams = (
        bigrams.groupBy("key").count().filter("count > 1").toArrow()["key"].to_numpy()
    )
    *hashes, n_total, n_inside = (
        column.to_numpy()
        for column in counts.toArrow().sort_by(word_columns[0]).columns
    )
    keys = np.union1d(hashes, repeated_bigrams).view(np.uint64)
    keys.sort()
    feature_indices = np.searchsorted(keys, np.stack(hashes).view(np.uint64))
    # Append one row representing all words that have no features.
    n_total, n_inside = np.append(n_total, n_words - n_total.sum()), np.append(
        n_inside, 0
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (
            np.append(params[feature_indices].sum(axis=0), 0)
            + _PRIOR_BIAS
            + _BIAS_SCALE * params[-2]
        )
        loss = dot(n_total, np.logaddexp(0, scores)) - dot(n_inside, scores)
        residuals = n_total * chance(scores)
        residuals -= n_inside
        gradient = np.bincount(
            feature_indices.ravel(),
            np.tile(residuals[:-1], len(feature_indices)),
            len(keys),
        )
        gradient = np.append(gradient, [_BIAS_SCALE * residuals.sum(), 0])
        return (
            loss + l2_penalty * dot(params, params) / 2,
            gradient + l2_penalty * params,
        )

    return keys, minimize(loss_and_gradient, np.zeros(len(keys) + 2), steps=300)


def _compute_loss_and_gradient(
    feature_blocks: DataFrame, model: ChainCrf
) -> tuple[float, np.ndarray]:
    """Return the model's loss and gradient, summed over all feature blocks."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(model.keys) + 3, np.int64)
        for block in (block for batch in batches for block in zip(*batch.columns)):
            offsets, positions, labels, *hashes = (
                column.values.to_numpy() for column in block
            )
            features = Features(offsets, positions, np.stack(hashes).view(np.uint64))
            loss_and_grad = np.append(
                *model.loss_and_gradient(features, labels.astype(bool))
            )
            total += np.rint(loss_and_grad / _QUANTIZATION_STEP).astype(np.int64)
        yield pa.record_batch({"total": [total.tobytes()]})

    partition_totals = feature_blocks.mapInArrow(
        aggregate_partition, "total binary"
    ).collect()
    total = _QUANTIZATION_STEP * sum(
        np.frombuffer(row.total, np.int64) for row in partition_totals
    )
    return total[0], total[1:]
