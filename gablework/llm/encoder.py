"""Batch tokenization that matches the ``tokenizers`` library's ids at several times its speed.

Byte-pair encoding never merges across pre-tokenizer boundaries, and most words repeat. Texts are
therefore split at positions where the supported pre-tokenizers are guaranteed to split, and only
pieces missing from the worker's cache are passed to the library. Any other tokenizer receives
whole texts.

Throughout this package, token ids are stored as binary values of little-endian uint32s.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gablework.llm.arrays import (
    build_byte_mask,
    bytes_of,
    split_at_offsets,
    extract_byte_ranges,
    leading_bytes,
    sizes_to_offsets,
    positions,
)
from gablework.llm.corpus import WHITE_SPACE

ID_TYPE = np.dtype("<u4")

# Each worker process caches the token ids of up to 2**_CACHE_BITS short pieces.
_CACHE_BITS = 19
# A cache lookup needs about 200 bytes per piece, so lookups are batched to bound memory use.
_PIECES_PER_BATCH = 2**16

# ASCII punctuation below "A" that never appears in a special token.
_PUNCTUATION = "!\"#$%&'()*+,-.:;=?@"
_IS_SPACE = build_byte_mask(WHITE_SPACE.encode())
_IS_PUNCTUATION = build_byte_mask(_PUNCTUATION.encode())
_IS_LETTER = build_byte_mask(ascii_letters.encode())
# Continuation bytes that form a Latin-1 letter after C3 (all but the multiply and divide signs).
_IS_LETTER_LAST_BYTE = build_byte_mask(set(range(0x80, 0xC0)) - {0x97, 0xB7})
_IS_VISIBLE = build_byte_mask(range(0x21, 0x7F))
# Exclude C2, E1, E2 and E3, the UTF-8 lead bytes of non-ASCII whitespace. Also exclude "<": it can
# start a special token, and whitespace before one is split as if it ended the text.
_IS_VISIBLE_FIRST_BYTE = _IS_VISIBLE | build_byte_mask(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_VISIBLE_FIRST_BYTE[ord("<")] = False
# A single word of Latin-1 letters, which the supported pre-tokenizers never split.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level vocabularies map unprintable bytes to consecutive characters starting at U+0100.
_BYTE_CHARS = np.arange(256, dtype="<u2")
_BYTE_CHARS[[*range(33), *range(127, 161), 173]] = 256 + np.arange(68)

# Normalizer and pre-tokenizer steps of the two supported pipelines, as stored in tokenizer files.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into a flat array of token ids and per-row offsets."""
    data, offsets = bytes_of(packed_ids)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets together with the guaranteed word boundaries inside each text.

    Boundaries fall before whitespace that follows a visible character, before a space that
    precedes one, between a letter and a punctuation mark, and after a single newline.
    """
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    pos = np.flatnonzero(data[2:-1] < ord("A")) + 2
    prev_byte = data.take(pos - 1)
    byte = data.take(pos)
    follows_visible = _IS_VISIBLE.take(prev_byte)
    precedes_visible = _IS_VISIBLE_FIRST_BYTE.take(data.take(pos + 1)) & ~is_start.take(
        pos + 1
    )
    follows_letter = _IS_LETTER.take(prev_byte)
    follows_letter |= _IS_LETTER_LAST_BYTE.take(prev_byte) & (
        data.take(pos - 2) == 0xC3
    )
    is_start[pos] |= (
        (_IS_SPACE.take(byte) & follows_visible)
        | ((byte == ord(" ")) & precedes_visible)
        | (_IS_PUNCTUATION.take(byte) & follows_letter)
    )
    is_start[pos[(byte == ord("\n")) & follows_visible & precedes_visible] + 1] = True
    return np.flatnonzero(is_start)


class _PieceCache:
    """Direct-mapped cache of token ids for pieces of up to 15 bytes and 7 tokens.

    A new piece evicts the previous entry in its slot. The full piece is the key, so hash
    collisions cannot cause false hits. Each row stores the token ids followed by their count.
    """

    def __init__(self, vocab_size: int) -> None:
        self._keys = np.zeros((2**_CACHE_BITS, 2), np.uint64)
        self._rows = np.zeros((2**_CACHE_BITS, 8), np.min_scalar_type(vocab_size))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, encode_fn: Callable
    ) -> tuple:
        """Return the pieces' token ids and token offsets, calling ``encode_fn`` on cache misses."""
        results = []
        for start in range(0, max(len(offsets) - 1, 1), _PIECES_PER_BATCH):
            batch = offsets[start : start + _PIECES_PER_BATCH + 1]
            results.append(
                self._encode_part(
                    data[batch[0] : batch[-1]], batch - batch[0], encode_fn
                )
            )
        ids, counts = map(np.concatenate, zip(*results))
        return ids.astype(ID_TYPE), sizes_to_offsets(counts)

    def _encode_part(
        self, data: np.ndarray, offsets: np.ndarray, encode_fn: Callable
    ) -> tuple:
        starts, sizes = offsets[:-1], np.diff(offsets)
        key_lo = leading_bytes(data, starts, sizes)
        key_hi = sizes.clip(max=16).view(np.uint64) << 56
        long_idx = np.flatnonzero(sizes > 8)
        key_hi[long_idx] |= leading_bytes(
            data, starts[long_idx] + 8, (sizes[long_idx] - 8).clip(max=7)
        )
        hashes = (key_lo ^ (key_hi * 0xBF58476D1CE4E5B9 >> 8)) * 0x9E3779B97F4A7C15
        slots = (hashes >> 64 - _CACHE_BITS).view(np.int64)
        keys = self._keys.take(slots, axis=0)
        rows = self._rows.take(slots, axis=0)
        misses = np.flatnonzero((keys[:, 0] != key_lo) | (keys[:, 1] != key_hi))

        uncached = extract_byte_ranges(
            data, starts[misses], offsets[misses + 1]
        ).dictionary_encode()
        new_ids, new_offsets = unpack_token_ids(
            encode_fn(uncached.dictionary).take(uncached.indices)
        )
        counts = rows[:, -1].astype(np.int64)
        new_counts = np.diff(new_offsets)
        counts[misses] = new_counts
        id_starts = np.arange(0, rows.size, 8)
        id_starts[misses] = rows.size + new_offsets[:-1]
        ids = np.append(rows, new_ids.astype(rows.dtype)).take(
            positions(id_starts, counts)
        )

        cacheable = np.flatnonzero((sizes[misses] < 16) & (new_counts < 8))
        new_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        inserts = cacheable[first_idx]
        self._keys[new_slots] = np.column_stack(
            [key_lo[misses[inserts]], key_hi[misses[inserts]]]
        )
        self._rows[new_slots] = np.append(new_ids, [0] * 8)[
            new_offsets[inserts, None] + np.arange(8)
        ]
        self._rows[new_slots, -1] = new_counts[inserts]
        return ids, counts


class Encoder:
    """Tokenizer for Spark tasks that does not add special tokens, truncate or pad.

    The tokenizer file is loaded on the driver and broadcast, so executors don't need access to it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self._word_form = _word_form(json.loads(tokenizer.to_str()))
        # Workers reuse broadcast values, so the piece cache stored here persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, []))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if set."""
        data, offsets = bytes_of(texts)
        starts = (
            find_piece_boundaries(data, offsets)
            if self._word_form
            else np.unique(offsets)
        )
        _, cache_ref = self._shared.value
        if not cache_ref:
            cache_ref.append(_PieceCache(self.n_ids))
        ids, id_offsets = cache_ref[0].encode(data, starts, self._encode_pieces)
        id_offsets = id_offsets[np.searchsorted(starts, offsets)]
        if end_id is None:
            return ids, id_offsets
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def decoder(self) -> Callable[[np.ndarray, np.ndarray], pa.Array]:
        """Return a function that decodes token ids and offsets to texts, keeping special tokens."""
        tokenizer, _ = self._shared.value
        tokens = pa.array(map(tokenizer.id_to_token, range(self.n_ids)), pa.string())

        def decode(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
            if tokenizer.decoder is None:
                return pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, tokens.take(ids)), " "
                )
            sequences = pa.LargeListArray.from_arrays(offsets, ids).to_pylist()
            texts = [
                tokenizer.decode(seq, skip_special_tokens=False) for seq in sequences
            ]
            return pa.array(texts, pa.string())

        return decode

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode plain words directly with the model, and other pieces with the full pipeline."""
        tokenizer, _ = self._shared.value
        texts = pieces.cast(pa.string())
        ids = []
        offsets = [0]
        is_plain = np.array(pc.match_substring_regex(texts, _PLAIN_WORD)) & bool(
            self._word_form
        )
        if is_plain.any():
            words = self._word_form(
                "!".join(texts.filter(is_plain).to_numpy(zero_copy_only=False))
            )
            words = _BYTE_CHARS.take(np.frombuffer(words.encode(), np.uint8)).tobytes()
            for tokens in map(
                tokenizer.model.tokenize, words.decode("utf-16-le").split("!")
            ):
                ids += [token.id for token in tokens]
                offsets.append(len(ids))
        for text in texts.filter(~is_plain).to_pylist():
            ids += tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(ids))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return split_at_offsets(np.array(ids, ID_TYPE), np.array(offsets)).take(indices)


def _word_form(config: dict) -> Callable[[str], str] | None:
    """Return the plain-word normalizer for a supported tokenizer config, or None otherwise."""
    steps = []
    for name, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := config[name]:
            steps += step.get(steps_key, [step])
    steps = [
        {key: step[key] for key in step if key != "trim_offsets"} for step in steps
    ]
    for token in config["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or not re.fullmatch(
            r"<[\w|/]+>", token["content"], re.ASCII
        ):
            return None
    if steps == _BYTE_LEVEL_STEPS:
        return str
    if steps == _WORD_END_STEPS:
        return lambda words: words.replace(" ", "").lower()
    return None
