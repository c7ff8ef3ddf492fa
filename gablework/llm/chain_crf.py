"""A linear-chain conditional random field (CRF) for inside/outside span tagging.

Each word's features are the word itself, its prefixes, and its bigrams with the previous and next
word. A tag sequence's score is the sum of the feature weights and bias of every inside word, plus
a transition weight (``cohesion``) for each adjacent pair of inside words. With two tags, this is
as expressive as a full transition matrix. Sequences are concatenated and processed as a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gablework.llm.arrays import (
    bytes_of,
    hash_spans,
    lookup_sorted,
    splitmix64,
    sizes_to_parent_indices,
)
from gablework.llm.words import Words

PREFIX_LENGTHS = (5, 4)
N_WORD_FEATURES = 1 + len(PREFIX_LENGTHS)

# Clip scores (log odds) to this magnitude so that products cannot overflow.
_MAX_SCORE = 50.0


@dataclass(frozen=True)
class Features:
    """Sparse features for a batch of sequences delimited by ``offsets``.

    ``hashes`` has one column of feature hashes for each word position in ``places``.
    """

    offsets: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: Words, keys: np.ndarray) -> Features:
        """Featurize the words that have an ``extract_word_features`` hash in sorted ``keys``."""
        vocab_hashes = extract_word_features(words.forms.dictionary)
        word_ids = words.forms.indices.to_numpy()
        positions = np.flatnonzero(
            lookup_sorted(keys, np.ones(len(keys), bool), vocab_hashes).any(axis=0)[
                word_ids
            ]
        )
        hashes = vocab_hashes[:, word_ids[positions]]
        has_transition = _transition_mask(words.offsets)
        prev_hashes = (
            vocab_hashes[0, word_ids.take(positions - 1, mode="clip")]
            * has_transition[positions]
        )
        next_hashes = (
            vocab_hashes[0, word_ids.take(positions + 1, mode="clip")]
            * has_transition[positions + 1]
        )
        bigrams = [
            splitmix64(prev_hashes) ^ hashes[0],
            splitmix64(~next_hashes) ^ hashes[0],
        ]
        return cls(words.offsets, positions, np.vstack([hashes, *bigrams]))


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with ``weights`` aligned to the sorted feature hashes in ``keys``.

    ``bias`` applies to every inside word; ``cohesion`` is the inside-to-inside transition weight.
    """

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    cohesion: float
    words_fitted: int = 0

    def marginals(self, words: Words, given_a_span: bool = False) -> np.ndarray:
        """Return the marginal probability that each word is inside a span.

        With ``given_a_span``, condition on the word's text containing at least one span.
        """
        scores = self.scores(Features.of(words, self.keys))
        marginals, _, log_z_terms = forward_backward(
            scores, _transition_mask(words.offsets), self.cohesion
        )
        if not given_a_span:
            return marginals
        text_indices = sizes_to_parent_indices(np.diff(words.offsets))
        return (
            marginals / -np.expm1(-np.bincount(text_indices, log_z_terms))[text_indices]
        )

    def scores(self, features: Features) -> np.ndarray:
        """Return each word's emission score for the inside tag."""
        scores = np.full(features.offsets[-1], self.bias)
        scores[features.places] += lookup_sorted(
            self.keys, self.weights, features.hashes
        ).sum(axis=0)
        return scores.clip(-_MAX_SCORE, _MAX_SCORE)

    def loss_and_gradient(
        self, features: Features, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient.

        ``labels`` is a boolean mask over ``features.places`` marking the inside words; all other
        words are outside. The gradient is ordered as weights, bias, cohesion.
        """
        scores = self.scores(features)
        has_transition = _transition_mask(features.offsets)
        marginals, pair_marginals, log_z_terms = forward_backward(
            scores, has_transition, self.cohesion
        )
        tagged_positions = features.places[labels]
        n_pairs = (
            (np.diff(tagged_positions) == 1) & has_transition[tagged_positions[1:]]
        ).sum()
        loss = (
            log_z_terms.sum() - scores[tagged_positions].sum() - self.cohesion * n_pairs
        )

        feature_indices = lookup_sorted(
            self.keys, np.arange(1, len(self.keys) + 1), features.hashes
        )
        residuals = np.tile(marginals[features.places] - labels, len(feature_indices))
        weight_grad = np.bincount(
            feature_indices.ravel(), residuals, len(self.keys) + 1
        )[1:]
        bias_cohesion_grad = [
            marginals.sum() - len(tagged_positions),
            pair_marginals.sum() - n_pairs,
        ]
        return loss, np.append(weight_grad, bias_cohesion_grad)


def extract_word_features(words: pa.Array) -> np.ndarray:
    """Return feature hashes: one row for the full words and one per prefix length."""
    feature_values = [
        words,
        *(pc.utf8_slice_codeunits(words, 0, length) for length in PREFIX_LENGTHS),
    ]
    spans = enumerate(map(bytes_of, feature_values))
    return np.stack(
        [
            hash_spans(data, offsets[:-1], offsets[1:]) + kind
            for kind, (data, offsets) in spans
        ]
    )


def forward_backward(
    scores: np.ndarray, has_transition: np.ndarray, cohesion: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inside marginals of each word and each adjacent pair, plus log-partition terms.

    There is one term per word, and a sequence's terms sum to its log partition function.
    ``has_transition`` flags whether each word boundary lies within a sequence, and includes
    entries for the two outer boundaries.
    """
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    transitions = np.where(
        has_transition, np.exp(np.clip(cohesion, -_MAX_SCORE, _MAX_SCORE)), 1.0
    )
    ones = np.ones(len(odds))
    forward = _propagate_odds(ones, odds, ones, odds * transitions[:-1])
    backward = _propagate_odds(ones, odds[::-1], ones, (odds * transitions[1:])[::-1])[
        ::-1
    ]

    inside_mass = forward * backward
    pair_mass = forward[:-1] * transitions[1:-1] * backward[1:]
    pair_marginals = (
        has_transition[1:-1] * pair_mass / (1 + forward[:-1] + backward[1:] + pair_mass)
    )
    return inside_mass / (odds + inside_mass), pair_marginals, np.log1p(forward)


def _propagate_odds(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return the odds after each step ``x -> (b + d x) / (a + c x)``, starting from zero.

    These steps are closed under composition, which allows a parallel prefix scan: compose adjacent
    steps, then recurse on the half-length chain. This takes O(log n) array operations.
    """
    if len(a) < 2:
        return b / a
    (a1, b1, c1, d1), (a2, b2, c2, d2) = zip(
        *((m[:-1:2], m[1::2]) for m in (a, b, c, d))
    )
    top_left = a1 * a2 + b1 * c2
    top_right = a1 * b2 + b1 * d2
    scale = 1 / (top_left + top_right)
    odds = np.zeros(len(a) + 1)
    odds[2::2] = _propagate_odds(
        top_left * scale,
        top_right * scale,
        (c1 * a2 + d1 * c2) * scale,
        (c1 * b2 + d1 * d2) * scale,
    )
    prev_odds = odds[:-1:2]
    odds[1::2] = (b[::2] + d[::2] * prev_odds) / (a[::2] + c[::2] * prev_odds)
    return odds[1:]


def _transition_mask(offsets: np.ndarray) -> np.ndarray:
    has_transition = np.ones(offsets[-1] + 1, bool)
    has_transition[offsets] = False
    return has_transition
