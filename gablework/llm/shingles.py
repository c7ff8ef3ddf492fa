"""Extract shingles (word n-grams) and count how many are unique to each document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gablework.llm.arrays import (
    blocks,
    build_byte_mask,
    bytes_of,
    hash_spans,
    mask_to_spans,
    splitmix64,
    sizes_to_offsets,
    positions,
    find_run_starts,
)
from gablework.llm.corpus import WHITE_SPACE, total_text_bytes
from gablework.llm.parcels import PARCEL_SCHEMA, RecordPartitioner

# Target bytes of input text per shingle-counting bucket.
BUCKET_BYTES = 6 * 2**20
NO_OWNER = -1

_IS_WORD_BYTE = ~build_byte_mask(WHITE_SPACE.encode())
_SHINGLE_COUNTS_SCHEMA = "id bigint, n_shingles bigint, n_private bigint"


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased ``width``-word shingles. A shorter text yields one shingle."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ``shingle_set`` as sorted 64-bit hashes, concatenated, and the set sizes."""
    data, offsets = bytes_of(pc.ascii_lower(texts))
    starts, stops = mask_to_spans(_IS_WORD_BYTE.take(data), offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    # Zero-pad each text so that a short text still fills one shingle.
    padded_offsets = sizes_to_offsets(n_words + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[positions(padded_offsets[:-1], n_words)] = hash_spans(
        data, starts, stops
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift, factor in enumerate(splitmix64(np.arange(width)) | 1):
        window_hashes += word_hashes[shift : shift + padded_offsets[-1]] * factor

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = splitmix64(window_hashes[positions(padded_offsets[:-1], counts)])
    bounds = sizes_to_offsets(counts)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    duplicate_idx = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, bounds)
    return np.delete(hashes, duplicate_idx), counts - np.diff(
        np.searchsorted(duplicate_idx, bounds)
    )


def count_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``n_shingles`` per id, and ``n_private``, a lower bound on those unique to that row.

    Shingles are shuffled as a bucket id plus a 32-bit hash; collisions can only lower the bound. A
    shingle shared by several texts in a block is emitted once with no owner, to avoid bucket skew.
    Null ids map to ``NO_OWNER``. Both counts are null for that id and for duplicate ids.
    """
    n_buckets = total_text_bytes(texts, per_row=8) // BUCKET_BYTES + 1
    # A record's value is either a shingle hash or, once per text, the size of its shingle set.
    by_shingle = RecordPartitioner(
        {"owner": "<i8", "value": "<u4", "is_size": "?"}, n_buckets
    )
    by_owner = RecordPartitioner(by_shingle.fields, n_buckets)

    def emit_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, sizes = shingle_hashes(block["text"], width)
            ids = block["doc_id"].fill_null(NO_OWNER).to_numpy()
            is_singleton = _singleton_mask(hashes)
            shared_hashes = np.sort(hashes[~is_singleton])
            shared_hashes = shared_hashes[find_run_starts(shared_hashes)]
            owners = [
                ids,
                np.repeat(ids, sizes)[is_singleton],
                np.full(len(shared_hashes), NO_OWNER),
            ]
            keys = np.concatenate(
                [splitmix64(ids), hashes[is_singleton], shared_hashes]
            )
            yield from by_shingle.pack(
                by_shingle.bucket_of(keys),
                owner=np.concatenate(owners),
                value=np.append(
                    sizes.astype(np.uint32), keys[len(ids) :].astype(np.uint32)
                ),
                is_size=np.arange(len(keys)) < len(ids),
            ).to_batches()

    def count_private(parcels: pa.Table) -> pa.Table:
        records = by_shingle.unpack(parcels)
        size_records = records[records["is_size"]]
        is_private = (
            _singleton_mask(records["value"].astype(np.uint64) << 32)
            & ~records["is_size"]
        )
        owners, counts = np.unique(records["owner"][is_private], return_counts=True)
        owners = np.append(size_records["owner"], owners)
        return by_owner.pack(
            by_owner.bucket_of(splitmix64(owners >> 8)),
            owner=owners,
            value=np.append(size_records["value"], counts),
            is_size=np.arange(len(owners)) < len(size_records),
        )

    def merge_counts(parcels: pa.Table) -> pa.Table:
        records = by_owner.unpack(parcels)
        owners, owner_idx = np.unique(records["owner"], return_inverse=True)
        is_size = records["is_size"]
        is_ambiguous = (np.bincount(owner_idx, is_size) > 1) | (owners == NO_OWNER)
        sums = [
            np.bincount(owner_idx, records["value"] * mask)
            for mask in (is_size, ~is_size)
        ]
        counts = [pa.array(total.astype(np.int64), mask=is_ambiguous) for total in sums]
        return pa.table([owners, *counts], ["id", "n_shingles", "n_private"])

    partial_counts = by_shingle.deliver(
        texts.mapInArrow(emit_shingles, PARCEL_SCHEMA)
    ).applyInArrow(count_private, PARCEL_SCHEMA)
    return by_owner.deliver(partial_counts).applyInArrow(
        merge_counts, _SHINGLE_COUNTS_SCHEMA
    )


def _singleton_mask(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes whose high bits are unique. The low bits hold the original index during sorting."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicate_idx = np.flatnonzero(
        (sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0
    )
    is_singleton = np.ones(len(hashes), bool)
    is_singleton[
        sorted_keys[np.append(duplicate_idx, duplicate_idx + 1)] % 2**index_bits
    ] = False
    return is_singleton
