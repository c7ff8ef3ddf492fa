"""Pack documents into training sequences using first-fit decreasing bin packing.

A single shuffle hashes documents into random groups of a few megabytes. Each group is then
tokenized and packed independently: pieces are placed longest first into the first sequence with
enough room. A tournament tree over the remaining capacity finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gablework.llm.arrays import (
    split_at_offsets,
    sizes_to_offsets,
    sizes_to_parent_indices,
    positions,
)
from gablework.llm.corpus import (
    select_id_and_text,
    number_duplicate_rows,
    total_text_bytes,
)
from gablework.llm.encoder import ID_TYPE, Encoder
from gablework.operators.frames import union_all

GROUP_BYTES = 3 * 2**20

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, padded ``ids`` and ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields
    only ``end_id``. Only documents longer than ``capacity`` are split, into full sequences and a
    remainder. Each piece records its ``doc_id``, its ``start`` within the document's ``doc_tokens``
    tokens, its ``length`` and its ``offset`` in the sequence. Sequences are padded to ``capacity``
    unless their length is a power of two.

    All rows are packed, including those with null or duplicate ids; empty input gives no sequences.
    Duplicate rows are salted with their copy number so they spread evenly across groups. Pieces of
    equal length are ordered by id and text, so the result depends only on the rows and parameters.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}.")
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def pack_group(key: tuple, group_docs: pa.Table) -> pa.Table:
        group_docs = group_docs.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        token_ids, doc_offsets = encoder.encode(
            group_docs["text"].combine_chunks(), end_id
        )
        doc_lengths = np.diff(doc_offsets)
        doc_idx, start, length, sequence_idx = _place_pieces(doc_lengths, capacity)

        first_piece_idx = sizes_to_offsets(np.bincount(sequence_idx))
        cumulative_tokens = sizes_to_offsets(length)
        offset = (
            cumulative_tokens[:-1] - cumulative_tokens[first_piece_idx[sequence_idx]]
        )
        n_tokens = np.diff(cumulative_tokens[first_piece_idx])
        sequence_offsets = sizes_to_offsets(
            np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
        )
        padded_ids = np.full(sequence_offsets[-1], pad_id, ID_TYPE)
        source_idx = positions(doc_offsets[doc_idx] + start, length)
        padded_ids[positions(sequence_offsets[sequence_idx] + offset, length)] = (
            token_ids[source_idx]
        )

        pieces = pa.StructArray.from_arrays(
            [
                group_docs["doc_id"].combine_chunks().take(doc_idx),
                start,
                length,
                doc_lengths[doc_idx],
                offset,
            ],
            ["doc_id", "start", "length", "doc_tokens", "offset"],
        )
        return pa.table(
            {
                "sequence_id": (key[0].as_py() << 32) + np.arange(len(n_tokens)),
                "n_tokens": n_tokens,
                "ids": split_at_offsets(padded_ids, sequence_offsets).cast(pa.binary()),
                "pieces": pa.ListArray.from_arrays(first_piece_idx, pieces),
            }
        )

    n_groups = total_text_bytes(docs, per_row=64) // group_bytes + 1
    group_expr = f"pmod(xxhash64({seed}L, doc_id, text, copy), {n_groups}) AS group"
    bucketed_docs = union_all(
        number_duplicate_rows(select_id_and_text(docs))
    ).selectExpr("doc_id", "text", group_expr)
    return bucketed_docs.groupBy("group").applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and slice of ``ids``."""
    bytes_per_token = ID_TYPE.itemsize
    piece_ids_expr = f"substring(ids, int(p.offset * {bytes_per_token} + 1), int(p.length * {bytes_per_token}))"
    pieces_expr = f"inline(transform(pieces, p -> named_struct('piece', p, 'ids', {piece_ids_expr})))"
    return sequences.selectExpr("sequence_id", pieces_expr).select(
        "sequence_id", "piece.*", "ids"
    )


def first_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin with enough room and return the bin indices.

    The leaves of a tournament tree hold each bin's free space, and each internal node holds the
    maximum of its two children. The first bin that fits is found by always descending into the
    leftmost child with enough free space.
    """
    n_leaves = 1 << len(sizes).bit_length()
    free_space, bins = [capacity] * (2 * n_leaves), []
    for size in sizes:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bins.append(node - n_leaves)
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


def _place_pieces(doc_lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, start, length and sequence index, sorted by sequence."""
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = sizes_to_parent_indices(n_pieces)
    start = positions(np.zeros_like(n_pieces), n_pieces) * capacity
    length = np.minimum(doc_lengths[doc_idx] - start, capacity)
    longest_first = np.argsort(-length, kind="stable")
    sequence_idx = np.array(first_fit(length[longest_first].tolist(), capacity))
    order = longest_first[np.argsort(sequence_idx, kind="stable")]
    return doc_idx[order], start[order], length[order], np.sort(sequence_idx)
