"""A minimal finite-state word acceptor and its composition with a one-edit transducer and itself.

Runs within a single Spark task on a few thousand words. States and arcs are stored as arrays, and
traversal is vectorized across all paths, one symbol per step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gablework.llm.arrays import (
    split_at_offsets,
    sizes_to_offsets,
    sizes_to_parent_indices,
    positions,
)

FINAL = 0
# Edit transducer states. The state after inserting a symbol is _INSERTED + symbol.
_UNEDITED, _EDITED, _INSERTED = 0, 1, 2


@dataclass(frozen=True)
class Acceptor:
    """A minimal deterministic acceptor with one ``initial`` state per word list.

    A state's ``height`` is the length of the suffixes it accepts. Its outgoing arcs start at
    ``first_arc`` and are sorted by ``symbol``. Each arc has a ``target`` state and a ``skipped``
    count of words that take an earlier arc. Summed along a path, these give the word's list index.
    """

    initial: np.ndarray
    height: np.ndarray
    first_arc: np.ndarray
    symbol: np.ndarray
    target: np.ndarray
    skipped: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, lengths: np.ndarray, list_starts: np.ndarray
    ) -> Acceptor:
        """Build an acceptor from concatenated non-empty words.

        Words within a list must be sorted ascending and have equal length. The trie is minimized
        bottom-up by merging nodes with identical arcs into one state (Revuz, 1992).
        """
        offsets = sizes_to_offsets(lengths)
        word_idx = sizes_to_parent_indices(lengths)
        idx = np.arange(len(symbols))
        mismatch = symbols != symbols.take(idx - lengths[word_idx], mode="clip")
        prefix_len = (
            np.minimum.reduceat(np.where(mismatch, idx, len(idx)), offsets[:-1])
            - offsets[:-1]
        )
        prefix_len[list_starts] = -1

        state, n_states = np.full(len(lengths), FINAL), 1
        heights, degrees, arcs = [[0]], [[0]], []
        for height in range(1, lengths.max() + 1):
            depth = lengths - height
            arc_words = np.flatnonzero((depth >= 0) & (prefix_len <= depth))
            node_starts = np.flatnonzero(prefix_len[arc_words] < depth[arc_words])
            degree = np.diff(node_starts, append=len(arc_words))
            symbol = symbols[offsets[arc_words + 1] - height]
            target = state[arc_words]
            skipped = arc_words - np.repeat(arc_words[node_starts], degree)

            signatures = split_at_offsets(
                target << 32 | symbol, sizes_to_offsets(degree)
            ).dictionary_encode()
            signature_ids = signatures.indices.to_numpy()
            _, unique_nodes = np.unique(signature_ids, return_index=True)
            arc_idx = positions(node_starts[unique_nodes], degree[unique_nodes])
            arcs.append(np.stack([symbol[arc_idx], target[arc_idx], skipped[arc_idx]]))
            heights.append(np.full(len(unique_nodes), height))
            degrees.append(degree[unique_nodes])
            state[arc_words[node_starts]], n_states = (
                n_states + signature_ids,
                n_states + len(unique_nodes),
            )
        first_arc = sizes_to_offsets(np.concatenate(degrees))
        return cls(
            state[list_starts], np.concatenate(heights), first_arc, *np.hstack(arcs)
        )

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs as (source indices into ``states``, arc indices)."""
        degrees = self.first_arc[states + 1] - self.first_arc[states]
        return sizes_to_parent_indices(degrees), positions(
            self.first_arc[states], degrees
        )

    def arc_with(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the index of each state's arc for the given symbol, or -1 if there is none."""
        query_keys = states << 32 | symbols
        arcs = np.searchsorted(self._arc_keys, query_keys)
        return np.where(self._arc_keys.take(arcs, mode="clip") == query_keys, arcs, -1)

    @cached_property
    def _arc_keys(self) -> np.ndarray:
        return sizes_to_parent_indices(np.diff(self.first_arc)) << 32 | self.symbol


def find_one_edit_pairs(
    acceptor: Acceptor, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Find word pairs at edit distance one, starting from the given pairs of initial states.

    Returns three rows: the state pair index and each word's index in its list. Right words must be
    the same length as left words or one symbol longer. The acceptor-transducer-acceptor composition
    is built in a forward pass that deduplicates states at each step. A backward pass prunes arcs
    that cannot reach an accepting state, so path enumeration never hits a dead end.
    """
    shape = (
        len(acceptor.height),
        _INSERTED + acceptor.symbol.max() + 1,
        len(acceptor.height),
    )
    states = (left, np.full(len(left), _UNEDITED), right)
    steps = []
    while len(states[0]):
        source, *next_states, left_skip, right_skip = _compose_arcs(acceptor, *states)
        state_ids, target = np.unique(
            np.ravel_multi_index(next_states, shape), return_inverse=True
        )
        accepting = state_ids == np.ravel_multi_index((FINAL, _EDITED, FINAL), shape)
        steps.append((np.stack([source, target, left_skip, right_skip]), accepting))
        states = np.unravel_index(state_ids, shape)

    frontier, matches = np.arange(len(left)), []
    paths = np.stack([frontier, 0 * frontier, 0 * frontier])
    for arcs, accepting in _trim_dead_arcs(steps):
        starts, stops = (
            np.searchsorted(arcs[0], frontier, side) for side in ("left", "right")
        )
        out_arcs = arcs[:, positions(starts, stops - starts)]
        frontier, paths = out_arcs[1], np.repeat(paths, stops - starts, axis=1)
        paths[1:] += out_arcs[2:]
        matches.append(paths[:, accepting[frontier]])
    return np.hstack([paths[:, :0], *matches])


def _trim_dead_arcs(steps: list[tuple]) -> list[tuple]:
    """Return each step's arcs that can reach acceptance, sorted by source, and accepting mask."""
    trimmed, live_states = [], []
    for arcs, accepting in reversed(steps):
        is_live = accepting.copy()
        is_live[live_states] = True
        arcs = arcs[:, is_live[arcs[1]]]
        trimmed.append((arcs[:, np.argsort(live_states := arcs[0])], accepting))
    return trimmed[::-1]


def _compose_arcs(
    acceptor: Acceptor, left: np.ndarray, edit: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return composed arcs as six rows: source, (left, edit, right) target and both skip counts.

    The transducer copies any symbol and makes one edit: an insertion or a substitution by a larger
    symbol. After an insertion it must copy a different symbol, so each pair has exactly one path.
    """
    source, right_arc = acceptor.arcs_from(right)
    left, edit, symbol = left[source], edit[source], acceptor.symbol[right_arc]
    is_unedited = edit == _UNEDITED
    is_right_longer = acceptor.height[right[source]] > acceptor.height[left]

    def build_arcs(
        idx: np.ndarray, left_arc: np.ndarray | None, next_edit: np.ndarray
    ) -> np.ndarray:
        selected_right_arc = right_arc[idx]
        if left_arc is None:
            next_left, left_skip = left[idx], 0 * idx
        else:
            next_left = acceptor.target[left_arc]
            left_skip = acceptor.skipped[left_arc]
        next_states = [next_left, next_edit[idx], acceptor.target[selected_right_arc]]
        return np.stack(
            [source[idx], *next_states, left_skip, acceptor.skipped[selected_right_arc]]
        )

    matching_arc = acceptor.arc_with(left, symbol)
    copy_idx = np.flatnonzero((matching_arc >= 0) & (edit != _INSERTED + symbol))
    subst_idx = np.flatnonzero(is_unedited & ~is_right_longer)
    idx, subst_arc = acceptor.arcs_from(left[subst_idx])
    is_smaller = acceptor.symbol[subst_arc] < symbol[subst_idx[idx]]
    return np.hstack(
        [
            build_arcs(copy_idx, matching_arc[copy_idx], np.minimum(edit, _EDITED)),
            build_arcs(
                subst_idx[idx[is_smaller]],
                subst_arc[is_smaller],
                np.full_like(edit, _EDITED),
            ),
            build_arcs(
                np.flatnonzero(is_unedited & is_right_longer), None, _INSERTED + symbol
            ),
        ]
    )
