"""Re-Pair compression of one shard of token ids (Larsson and Moffat, DCC 1999).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols, so rules can reference
earlier rules. Each pass replaces the few thousand most frequent pairs instead of a single one.
When two occurrences overlap, the more frequent pair takes precedence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gablework.llm.arrays import sizes_to_offsets, find_run_starts

PAIRS_PER_PASS = 4096
# Storing a rule costs as much as four symbols, so replacing a rarer pair would not save space.
MIN_OCCURRENCES = 5
# Stop once a pass shortens the sequence by no more than this fraction.
MIN_GAIN = 0.01

_SLOT_BITS = 18
_NO_RANK = 2**16 - 2


@dataclass(frozen=True)
class Grammar:
    """A compressed token sequence and the rules needed to expand it.

    ``symbols`` below ``n_terminals`` are token ids; the rest are nonterminals that refer to pairs
    in ``rules``. ``lengths`` holds the number of token ids that each rule expands to.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, n_terminals: int) -> Grammar:
        symbols = ids.astype(symbol_type(n_terminals))
        rules = np.empty((0, 2), symbols.dtype)
        lengths = np.ones(n_terminals, "<u4")
        while max_rules := min(PAIRS_PER_PASS, 256**symbols.itemsize - len(lengths)):
            prev_length = len(symbols)
            symbols, new_rules = _replace_pairs(symbols, len(lengths), max_rules)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype="<u4")]
            )
            if prev_length - len(symbols) <= MIN_GAIN * prev_length:
                break
        return cls(n_terminals, rules, lengths[n_terminals:], symbols)

    @classmethod
    def from_bytes(
        cls, n_terminals: int, rules: bytes, lengths: bytes, symbols: bytes
    ) -> Grammar:
        dtype = symbol_type(n_terminals)
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        return cls(
            n_terminals,
            pairs,
            np.frombuffer(lengths, "<u4"),
            np.frombuffer(symbols, dtype),
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols in that range."""
        lengths = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        offsets = sizes_to_offsets(lengths[self.symbols])
        first, last = np.searchsorted(offsets, [start + 1, stop]) - [1, 0]
        ids = np.empty(offsets[last] - offsets[first], "<u4")
        symbols = self.symbols[first:last]
        positions = offsets[first:last] - offsets[first]
        while len(symbols):
            ids[positions] = symbols
            pending = np.flatnonzero(symbols >= self.n_terminals)
            left, right = self.rules.take(symbols[pending] - self.n_terminals, axis=0).T
            positions = positions[pending]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start - offsets[first] : stop - offsets[first]]


def symbol_type(n_terminals: int) -> np.dtype:
    """Return uint16 if it fits the terminals plus one pass of new rules, otherwise uint32."""
    return np.dtype("<u2" if n_terminals + PAIRS_PER_PASS <= 2**16 else "<u4")


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the new rules."""
    width = symbols.itemsize
    pairs = symbols[:-1] | (symbols[1:].astype(f"<u{2 * width}") << 8 * width)
    top_pairs = _most_frequent_pairs(pairs, max_rules)
    ranks = _lookup_pair_ranks(pairs, top_pairs)
    positions = _select_non_overlapping(ranks)

    used_ranks = ranks[positions]
    is_used = np.bincount(used_ranks, minlength=len(top_pairs)) > 0
    symbols[positions] = (next_symbol - 1 + np.cumsum(is_used)).astype(symbols.dtype)[
        used_ranks
    ]
    return np.delete(symbols, positions + 1), top_pairs[is_used].view(
        symbols.dtype
    ).reshape(-1, 2)


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    starts = find_run_starts(sorted_pairs)
    counts = np.diff(starts, append=len(sorted_pairs))
    eligible = np.flatnonzero(counts >= MIN_OCCURRENCES)
    return sorted_pairs[
        starts[eligible[np.argsort(-counts[eligible], kind="stable")[:limit]]]
    ]


def _lookup_pair_ranks(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Look up each pair's rank in ``top_pairs`` using a hash table with one pair per slot.

    On a hash collision, the less frequent pair is deferred to the next pass.
    """

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        n_bits = 8 * values.itemsize
        return (values * (0x9E3779B97F4A7C15 >> 64 - n_bits)) >> n_bits - _SLOT_BITS

    if not len(top_pairs):
        return np.full(len(pairs), _NO_RANK, np.uint16)
    table = np.zeros(2**_SLOT_BITS, np.uint16)
    slots, best_ranks = np.unique(hash_to_slots(top_pairs), return_index=True)
    table[slots] = best_ranks
    ranks = table.take(hash_to_slots(pairs))
    return np.maximum(ranks, (top_pairs.take(ranks) != pairs) * np.uint16(_NO_RANK))


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of non-overlapping ranked pairs to replace.

    Selects pairs that outrank both neighbours, excludes those neighbours, then repeats once.
    """
    priority = np.full(len(ranks) + 2, _NO_RANK, np.uint16)
    priority[1:-1] = np.minimum(ranks, _NO_RANK // 2) * 2
    # Break ties within a run of identical symbols by preferring alternate positions.
    priority[2::2] |= 1
    is_selected = np.zeros(len(priority), bool)
    for _ in range(2):
        inner = priority[1:-1]
        is_selected[1:-1] |= (
            (inner < _NO_RANK) & (inner < priority[:-2]) & (inner < priority[2:])
        )
        inner |= (is_selected[:-2] | is_selected[2:]) * np.uint16(_NO_RANK)
    return np.flatnonzero(is_selected[1:-1])
