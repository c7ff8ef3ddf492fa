"""Tokenize a batch of texts into words for tagging."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gablework.llm.arrays import (
    build_byte_mask,
    bytes_of,
    split_at_offsets,
    mask_to_spans,
    sizes_to_offsets,
)

_IS_WORD_BYTE = build_byte_mask(
    [*(ascii_letters + digits).encode(), *range(0x80, 0x100)]
)
# UTF-8 lead byte and sequence length for Latin-1 symbols, general punctuation and emoji.
_UTF8_SYMBOL_LEADS = ((0xC2, 2), (0xE2, 3), (0xF0, 4))


@dataclass(frozen=True)
class Words:
    """Alphanumeric tokens from a batch of texts, stored as flat arrays.

    ``forms`` holds the lowercased tokens and ``offsets`` delimits the tokens of each text.
    ``starts`` and ``stops`` are each token's byte offsets in the concatenated texts.
    """

    forms: pa.DictionaryArray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = bytes_of(texts)
        word_mask = _IS_WORD_BYTE.take(data)
        for lead_byte, length in _UTF8_SYMBOL_LEADS:
            word_mask[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        starts, stops = mask_to_spans(word_mask, offsets)
        tokens = split_at_offsets(
            data[word_mask], sizes_to_offsets(stops - starts)
        ).dictionary_encode()
        lowercased = pc.utf8_lower(
            tokens.dictionary.cast(pa.string())
        ).dictionary_encode()
        return cls(
            lowercased.take(tokens.indices),
            np.searchsorted(starts, offsets),
            starts,
            stops,
        )
