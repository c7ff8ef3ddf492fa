"""Byte-pair encoding that reuses token ids for passages shared between documents.

Texts are split using content-defined chunking with a rolling hash, so a passage produces the same
chunks regardless of its position. Chunks are counted across the corpus, and each repeated chunk is
encoded once into a distributed table. The most frequent are broadcast, up to a byte limit, and the
rest are joined only to the texts that contain them. Chunks that occur once are encoded within each
task. A chunk boundary may split a token, so the text around it is re-encoded in a repair window
that expands until its token ids match those of the chunks at both ends.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gablework.llm.arrays import (
    blocks,
    bytes_of,
    split_at_offsets,
    extract_byte_ranges,
    hash_spans,
    splitmix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    positions,
)
from gablework.llm.corpus import TEXT_HASH, select_id_and_text
from gablework.llm.encoder import Encoder, unpack_token_ids, find_piece_boundaries
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.matching import prefilter_by_keys, semi_join, split_by_match
from gablework.operators.skew import lookup_join
from gablework.sources.scratch import materialize, materialize_and_cleanup

# Maximum bytes of text whose token ids are broadcast rather than joined. Only affects shuffling.
SHARED_BYTES = 16 * 2**20
# Rarer chunks are cheaper to join than to broadcast, even if they fit within the byte limit.
MIN_USES_TO_BROADCAST = 8
MEAN_CHUNK_BYTES, MIN_CHUNK_BYTES = 256, 32

# 16-bit Gear hash: each byte adds a random value that is shifted out after 16 steps.
_WINDOW = 16
_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
# Initial repair window size, in word boundaries on each side of a chunk boundary.
_INITIAL_REPAIR_RADIUS = 2
_ENCODED_CHUNK_SCHEMA = "hash bigint, chunk binary, ids binary"


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    shared_bytes: int = SHARED_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each input row.

    With ``decode``, also return the ``decoded`` text of those ids. Null or empty text produces no
    tokens. Null document ids and duplicate rows are preserved, text length is unlimited, and empty
    input produces empty output.
    """
    texts = select_id_and_text(docs).selectExpr("*", f"{TEXT_HASH} AS text_hash")
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    frequent_chunks, chunks_by_text = encode_shared_chunks(texts, encoder, shared_bytes)
    frequent_chunks = docs.sparkSession.sparkContext.broadcast(frequent_chunks)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = encoder.decoder() if decode else None
        for block in blocks(batches):
            digests, cached_ids = (
                field.to_pylist() for field in block["chunks"].flatten().flatten()
            )
            shared = ChainMap(dict(zip(digests, cached_ids)), frequent_chunks.value)
            ids, offsets = encode_by_chunks(block["text"], encoder, shared)
            columns = {
                "doc_id": block["doc_id"],
                "ids": split_at_offsets(ids, offsets).cast(pa.binary()),
            }
            yield pa.record_batch(
                columns | ({"decoded": decoder(ids, offsets)} if decode else {})
            )

    matched, unmatched = split_by_match(texts, chunks_by_text, ["text_hash"])
    texts_with_chunks = union_all(
        [lookup_join(matched, chunks_by_text, ["text_hash"]), unmatched]
    )
    return texts_with_chunks.mapInArrow(
        encode_batches, "doc_id bigint, ids binary" + ", decoded string" * decode
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode token ``ids`` and return ``doc_id`` and ``decoded``. Null ``ids`` count as empty."""
    encoder = Encoder(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = encoder.decoder()
        for block in blocks(batches, "ids"):
            texts = decoder(*unpack_token_ids(block["ids"]))
            yield pa.record_batch({"doc_id": block["doc_id"], "decoded": texts})

    rows = encoded.selectExpr("bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids")
    return rows.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted union of the text offsets and the content-defined cut points."""
    rolling_hash, width = _GEAR_TABLE.take(data), 1
    while width < _WINDOW:
        rolling_hash[width:] += rolling_hash[:-width] << width
        width *= 2
    cut_points = np.flatnonzero(rolling_hash[:-1] < 2**16 // MEAN_CHUNK_BYTES) + 1
    offset_in_text = (
        cut_points - offsets[np.searchsorted(offsets, cut_points, "right") - 1]
    )
    is_continuation_byte = data[cut_points] & 0xC0 == 0x80
    cut_points = cut_points[(offset_in_text >= MIN_CHUNK_BYTES) & ~is_continuation_byte]
    return np.union1d(
        cut_points[np.diff(cut_points, prepend=0) >= MIN_CHUNK_BYTES], offsets
    )


def encode_shared_chunks(
    texts: DataFrame, encoder: Encoder, max_bytes: int
) -> tuple[dict[bytes, bytes], DataFrame]:
    """Encode each repeated chunk in ``texts``, which has ``text`` and ``text_hash`` columns.

    Returns a dict of token ids keyed by SHA-256 digest for the most frequent chunks, covering at
    most ``max_bytes`` of text, and a DataFrame of the remaining ``chunks`` for each ``text_hash``.
    """
    frequent_chunks = {}

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "chunk"):
            ids = split_at_offsets(*encoder.encode(block["chunk"]))
            yield block.append_column("ids", ids.cast(pa.binary()))

    def build_chunk_lookups() -> DataFrame:
        occurrences = materialize(_split_into_chunks(texts, with_bytes=False))
        counts = occurrences.groupBy("hash", "size").count().filter("count > 1")
        frequency_score = "int(log2(count)) * 256 + (hash & 255)"
        priority = (
            f"IF(count < {MIN_USES_TO_BROADCAST}, -1, {frequency_score}) AS grade"
        )
        repeated_chunks = materialize(counts.selectExpr("hash", "size", priority))
        chunks = prefilter_by_keys(
            _split_into_chunks(texts, with_bytes=True), repeated_chunks, ["hash"]
        )
        encoded = (
            chunks.select("hash", "chunk")
            .distinct()
            .mapInArrow(encode_batches, _ENCODED_CHUNK_SCHEMA)
        )
        chunk_lookup = materialize(
            encoded.selectExpr("hash", "unhex(sha2(chunk, 256)) AS digest", "ids")
        )

        is_frequent = f"grade > {_find_cutoff_priority(repeated_chunks, max_bytes)}"
        collected = semi_join(
            chunk_lookup, repeated_chunks.filter(is_frequent), ["hash"]
        ).toArrow()
        frequent_chunks.update(
            zip(collected["digest"].to_pylist(), collected["ids"].to_pylist())
        )
        chunk_refs = semi_join(
            occurrences.drop("size"),
            repeated_chunks.filter(f"NOT {is_frequent}"),
            ["hash"],
        )
        joined = lookup_join(materialize(chunk_refs.distinct()), chunk_lookup, ["hash"])
        return aggregate_by(
            joined, ["text_hash"], "collect_list(struct(digest, ids)) AS chunks"
        )

    chunks_by_text = materialize_and_cleanup(texts.sparkSession, build_chunk_lookups)
    return frequent_chunks, chunks_by_text


def encode_by_chunks(
    texts: pa.Array, encoder: Encoder, shared: Mapping[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``texts`` by chunk, repair the boundaries, and return token ids and per-text offsets.

    ``shared`` maps the SHA-256 digests of already encoded chunks to their token ids.
    """
    data, offsets = bytes_of(texts)
    chunk_offsets = find_chunk_boundaries(data, offsets)
    chunks = split_at_offsets(data, chunk_offsets).dictionary_encode()
    cached_ids = [
        shared.get(sha256(chunk).digest()) for chunk in chunks.dictionary.to_pylist()
    ]
    cache_misses = chunks.dictionary.filter(
        pa.array([cached is None for cached in cached_ids], pa.bool_())
    )
    new_ids = iter(split_at_offsets(*encoder.encode(cache_misses)).to_pylist())
    encoded = [next(new_ids) if cached is None else cached for cached in cached_ids]
    ids, id_offsets = unpack_token_ids(
        pa.array(encoded, pa.large_binary()).take(chunks.indices)
    )

    def get_id_offset(chunk_start: np.ndarray) -> np.ndarray:
        return id_offsets[np.searchsorted(chunk_offsets, chunk_start)]

    cut_points = np.setdiff1d(chunk_offsets, offsets)
    word_ends = find_piece_boundaries(data, offsets)
    radii = np.full(len(cut_points), _INITIAL_REPAIR_RADIUS)
    while len(cut_points):
        begin, end, first, last = _build_repair_windows(
            cut_points, radii, word_ends, offsets
        )
        tails = encoder.encode(extract_byte_ranges(data, begin, cut_points[first]))
        heads = encoder.encode(extract_byte_ranges(data, cut_points[last], end))
        patches = encoder.encode(extract_byte_ranges(data, begin, end))
        splice_starts = get_id_offset(cut_points[first]) - np.diff(tails[1])
        splice_stops = get_id_offset(cut_points[last]) + np.diff(heads[1])
        left_matches = _ids_match_at(tails, ids, splice_starts) & _boundary_ids_match(
            tails, patches, 0
        )
        right_matches = _ids_match_at(
            heads, ids, get_id_offset(cut_points[last])
        ) & _boundary_ids_match(heads, patches, 1)
        converged = (left_matches | np.isin(begin, offsets)) & (
            right_matches | np.isin(end, offsets)
        )
        if converged.all():
            offset_shifts = sizes_to_offsets(
                np.diff(patches[1]) - (splice_stops - splice_starts)
            )
            adjusted_offsets = (
                get_id_offset(offsets) + offset_shifts[np.searchsorted(begin, offsets)]
            )
            return _splice(ids, splice_starts, splice_stops, *patches), adjusted_offsets
        radii[~np.repeat(converged, last - first + 1)] *= 2
    return ids, get_id_offset(offsets)


def _split_into_chunks(texts: DataFrame, with_bytes: bool) -> DataFrame:
    """Return ``text_hash``, ``hash`` and ``size`` for each chunk of at least ``MIN_CHUNK_BYTES``.

    With ``with_bytes``, also return the chunk's content as ``chunk``.
    """

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = bytes_of(block["text"])
            chunk_offsets = find_chunk_boundaries(data, offsets)
            text_indices = np.searchsorted(offsets, chunk_offsets[:-1], "right") - 1
            columns = {
                "text_hash": block["text_hash"].take(text_indices),
                "hash": hash_spans(data, chunk_offsets[:-1], chunk_offsets[1:]).view(
                    np.int64
                ),
                "size": np.diff(chunk_offsets),
            }
            if with_bytes:
                columns["chunk"] = split_at_offsets(data, chunk_offsets).cast(
                    pa.binary()
                )
            yield pa.record_batch(columns)

    schema = (
        "text_hash bigint, hash bigint, size bigint" + ", chunk binary" * with_bytes
    )
    chunks = texts.select("text", "text_hash").mapInArrow(chunk_batches, schema)
    return chunks.filter(f"size >= {MIN_CHUNK_BYTES}")


def _find_cutoff_priority(repeated_chunks: DataFrame, max_bytes: int) -> int:
    """Return the highest priority (``grade``) at which the cumulative size exceeds ``max_bytes``.

    Sizes are accumulated in descending priority order. Returns -1 if all chunks fit.
    """
    histogram = sorted(
        aggregate_by(repeated_chunks, ["grade"], "sum(size) AS size").collect(),
        reverse=True,
    )
    totals = accumulate(row.size for row in histogram)
    return next(
        (row.grade for row, total in zip(histogram, totals) if total > max_bytes), -1
    )


def _build_repair_windows(
    cut_points: np.ndarray,
    radii: np.ndarray,
    word_ends: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Build repair windows around the cut points, merging any that overlap.

    Returns each window's start and end offsets and the indices of its first and last cut points.
    """
    text_end_indices = np.searchsorted(offsets, cut_points, "right")
    left_bounds = word_ends.take(
        np.searchsorted(word_ends, cut_points) - radii, mode="clip"
    )
    right_bounds = word_ends.take(
        np.searchsorted(word_ends, cut_points, "right") + radii - 1, mode="clip"
    )
    begin = np.minimum.accumulate(
        np.maximum(left_bounds, offsets[text_end_indices - 1])[::-1]
    )[::-1]
    end = np.maximum.accumulate(np.minimum(right_bounds, offsets[text_end_indices]))
    first = np.flatnonzero(np.concatenate([[True], begin[1:] >= end[:-1]]))
    last = np.append(first[1:], len(cut_points)) - 1
    return begin[first], end[last], first, last


def _ids_match_at(sequences: tuple, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Check whether each token sequence occurs in ``ids`` at its start offset."""
    values = sequences[0]
    sizes = np.diff(sequences[1])
    mismatches = ids.take(positions(starts, sizes), mode="clip") != values
    return (
        np.bincount(sizes_to_parent_indices(sizes)[mismatches], minlength=len(sizes))
        == 0
    )


def _boundary_ids_match(left: tuple, right: tuple, side: int) -> np.ndarray:
    """Check whether paired sequences have the same first (side 0) or last (side 1) token id."""
    matches = (np.diff(left[1]) > 0) & (np.diff(right[1]) > 0)
    non_empty = np.flatnonzero(matches)
    left_ids, right_ids = (
        ids[offsets[non_empty + side] - side] for ids, offsets in (left, right)
    )
    matches[non_empty] = left_ids == right_ids
    return matches


def _splice(
    ids: np.ndarray,
    splice_starts: np.ndarray,
    splice_stops: np.ndarray,
    patches: np.ndarray,
    patch_offsets: np.ndarray,
) -> np.ndarray:
    """Return ``ids`` with each range replaced by its patch, delimited by ``patch_offsets``."""
    starts, stops = np.empty((2, 2 * len(splice_starts) + 1), np.int64)
    starts[::2], stops[::2] = np.append(0, splice_stops), np.append(
        splice_starts, len(ids)
    )
    starts[1::2], stops[1::2] = (
        len(ids) + patch_offsets[:-1],
        len(ids) + patch_offsets[1:],
    )
    return np.concatenate([ids, patches])[positions(starts, stops - starts)]
