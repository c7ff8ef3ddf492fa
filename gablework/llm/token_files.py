"""Read and write a corpus as a single stream of token ids in grammar-compressed shards.

The directory holds two Parquet tables. Each row of ``shards`` covers a few megabytes of consecutive
documents: their ids and token counts, and a Re-Pair grammar as ``rules``, ``lengths`` and
``symbols``. ``parts`` records the stream offset of each write task's shards; it is written last,
so incomplete output can't be read. Any range of the stream can be decoded independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, sha2

from gablework.functions.text import literals
from gablework.llm.arrays import blocks, split_at_offsets, sizes_to_offsets
from gablework.llm.corpus import select_id_and_text, number_duplicate_rows
from gablework.llm.encoder import Encoder
from gablework.llm.grammar import Grammar
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.numbering import add_running_total
from gablework.operators.sizing import MEGABYTE, tasks_for

_SHARD_SCHEMA = (
    "part bigint, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>,"
    " n_terminals bigint, rules binary, lengths binary, symbols binary"
)
# Id range bounds are estimated from a sample, which affects the file layout but never the results.
_SAMPLED_IDS_PER_PART = 200
# Rows are large, so keep row groups small to bound reader memory and allow row group skipping.
_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Write tokenized documents to the new directory ``path`` in id order, each ending in ``end_id``.

    Null or empty text encodes as ``end_id`` alone, and documents are never split across shards.
    Every row is written: null ids sort last, and duplicate ids sort by the SHA-256 of their text.
    Empty input produces an empty stream.
    """
    spark = docs.sparkSession
    encoder = Encoder(spark, tokenizer_path)
    n_terminals = max(encoder.n_ids, end_id + 1)

    def encode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for block in blocks(batches):
            token_ids, offsets = encoder.encode(block["text"], end_id)
            grammar = Grammar.of(token_ids, n_terminals)
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "offset": [tokens_written],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "doc_tokens": [np.diff(offsets)],
                    "n_terminals": [n_terminals],
                    "rules": [grammar.rules.tobytes()],
                    "lengths": [grammar.lengths.tobytes()],
                    "symbols": [grammar.symbols.tobytes()],
                }
            )
            tokens_written += len(token_ids)

    sorted_df = _sort_by_id(select_id_and_text(docs))
    sorted_df.mapInArrow(encode_shards, _SHARD_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")

    part_sizes = aggregate_by(
        _read_shards(spark, path), ["part"], "sum(n_tokens) AS size"
    )
    parts = add_running_total(part_sizes, ["part"], "size", "part_stop")
    parts = parts.selectExpr("part", "part_stop - size AS part_start", "part_stop")
    parts.write.parquet(f"{path}/parts")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every document as ``doc_id``, its ``start`` offset in the stream and its token ``ids``."""

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            offsets = sizes_to_offsets(shard["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "ids": split_at_offsets(
                        grammar.expand(0, offsets[-1]), offsets
                    ).cast(pa.binary()),
                }
            )

    shards = _with_stream_offsets(
        _read_shards(spark, path), spark.read.parquet(f"{path}/parts")
    )
    return shards.mapInArrow(
        decode_documents, "doc_id bigint, start bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as ``start`` and ``ids``, one row per overlapping shard."""

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            local_start, local_stop = (np.array([start, stop]) - shard["start"]).clip(
                0, shard["n_tokens"]
            )
            token_ids = grammar.expand(local_start, local_stop)
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [token_ids.tobytes()]}
            )

    parts = spark.read.parquet(f"{path}/parts")
    parts = parts.filter(f"part_start < {stop} AND part_stop > {start}")
    min_part, max_part = parts.selectExpr("min(part)", "max(part)").collect()[0]
    shards = _with_stream_offsets(
        _read_shards(spark, path).filter(col("part").between(min_part, max_part)), parts
    )
    overlapping_shards = shards.filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return overlapping_shards.mapInArrow(decode_range, "start bigint, ids binary")


def _sort_by_id(texts: DataFrame) -> DataFrame:
    """Sort like ``orderBy``, but sample only the ids for range bounds, so the text is read once.

    If ids are null or duplicated, text hashes and copy numbers extend the range key to avoid skew.
    """
    n_partitions = tasks_for(texts, MEGABYTE)
    if len(numbered_dfs := number_duplicate_rows(texts)) > 1:
        sort_keys = [asc_nulls_last("doc_id"), sha2("text", 256), col("copy")]
        return (
            union_all(numbered_dfs)
            .repartitionByRange(n_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
    ids = texts.select("doc_id").dropna()
    fraction = min(1.0, _SAMPLED_IDS_PER_PART * n_partitions / max(ids.count(), 1))
    sampled_ids = np.sort(ids.sample(fraction, seed=0).toArrow()["doc_id"].to_numpy())
    bounds = [
        int(chunk[-1])
        for chunk in np.array_split(sampled_ids, n_partitions)[:-1]
        if len(chunk)
    ]
    steps = ", ".join(
        str(2**power) for power in reversed(range(n_partitions.bit_length()))
    )
    bound_expr = f"get(array({literals([*bounds, 2**63 - 1])}), at + step - 1)"
    binary_search = f"aggregate(array({steps}), 0, (at, step) -> IF({bound_expr} < doc_id, at + step, at))"
    partitioned_df = texts.repartitionById(
        n_partitions, expr(f"IF(doc_id IS NULL, {n_partitions - 1}, {binary_search})")
    )
    return partitioned_df.sortWithinPartitions(asc_nulls_last("doc_id"), "text")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _with_stream_offsets(shards: DataFrame, parts: DataFrame) -> DataFrame:
    # The parts table has one row per write task, so it is small enough to broadcast.
    return shards.join(broadcast(parts), "part").selectExpr(
        "*", "part_start + offset AS start"
    )


def _iter_grammars(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            grammar_fields = (
                shard[name] for name in ("n_terminals", "rules", "lengths", "symbols")
            )
            yield shard, Grammar.from_bytes(*grammar_fields)
