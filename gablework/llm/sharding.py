"""Shuffle documents into shards using a Feistel permutation of their global row numbers.

Rows are numbered in id order, and a keyed permutation maps each row number to a position in the
shuffled corpus. Positions are assigned to shards round-robin, so shard and slot can be computed
directly, row counts differ by at most one, and mapping a slot back to its row needs no lookup table.
The same ids and seed produce the same shards on any cluster, regardless of input partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from gablework.llm.arrays import splitmix64
from gablework.operators.frames import aggregate_by
from gablework.operators.id_set import id_bitmap_agg, id_block_start
from gablework.operators.numbering import number_rows, add_running_total
from gablework.operators.sizing import get_shuffle_partitions
from gablework.operators.skew import lookup_join
from gablework.sources.scratch import materialize

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers in ``[0, size)``."""

    size: int
    seed: int = 0

    def apply(self, indices: np.ndarray, inverse: bool = False) -> np.ndarray:
        """Permute each index, reapplying the cipher until it is below ``size`` (cycle walking)."""
        result = indices.astype(np.uint64)
        if (result >= self.size).any():
            raise ValueError(
                f"Only numbers from 0 to below {self.size} can be permuted."
            )
        pending = np.arange(len(result))
        while len(pending):
            result[pending] = self._encipher(result[pending], inverse)
            pending = pending[result[pending] >= self.size]
        return result.astype(np.int64)

    def _encipher(self, indices: np.ndarray, inverse: bool) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        round_keys = splitmix64(
            splitmix64(np.array([self.seed]))
            + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64)
        )
        left, right = np.divmod(indices, 2**half_bits)
        for key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) % 2**half_bits)
        return right * 2**half_bits + left


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns to ``docs``.

    Texts are ignored, so they may be null, empty or of any length. Rows with null or duplicate ids
    each get a distinct slot. Existing ``shard`` or ``slot`` columns are replaced, and empty input
    produces empty output.
    """
    return _assign_shards_with_count(docs, n_shards, seed)[0]


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write the output of ``assign_shards`` to the new directory ``path`` and read it back.

    Each shard is a ``shard=N`` partition whose files, sorted by name, hold its slots in order. Each
    task's slot range is known in advance, so the write needs one shuffle and no sampling.
    """
    sharded, n_rows = _assign_shards_with_count(docs, n_shards, seed)
    files_per_shard = -(-get_shuffle_partitions(docs) // n_shards)
    slots_per_file = n_rows // (n_shards * files_per_shard) + 1
    partition_id = expr(f"int(shard * {files_per_shard} + slot div {slots_per_file})")
    ordered = sharded.repartitionById(
        n_shards * files_per_shard, partition_id
    ).sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _assign_shards_with_count(
    docs: DataFrame, n_shards: int, seed: int
) -> tuple[DataFrame, int]:
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}.")
    numbered, n_rows = _number(
        docs.selectExpr("bigint(doc_id) AS id", "struct(*) AS document")
    )
    permutation = Permutation(n_rows, seed)

    @arrow_udf("bigint")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    sharded = numbered.withColumn("place", permute_row_numbers("row_no")).select(
        *(col("document")[name].alias(name) for name in passthrough_columns),
        expr(f"place div {n_shards} AS slot"),
        expr(f"int(place % {n_shards}) AS shard"),
    )
    return sharded, n_rows


def _number(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``document`` with a zero-based ``row_no``, along with the total row count.

    Sorts one bitmap per block of 64 ids instead of the documents: a row's number is the count of ids
    in earlier blocks plus the set bits below its own. Rows in blocks with a null or duplicate id do
    need a sort and are numbered last. Identical rows are interchangeable, so an arbitrary tiebreaker
    is safe and lets the sort distribute them across tasks.
    """
    block_expr = f"{id_block_start('id')} AS block"
    bitmaps = aggregate_by(
        rows, [block_expr], f"{id_bitmap_agg('id')} AS bits", "count(*) AS n"
    )
    bitmaps = materialize(bitmaps.selectExpr("*", "n <=> bit_count(bits) AS is_sound"))
    counts = bitmaps.selectExpr("sum(n)", "sum(n) FILTER (WHERE is_sound)").collect()[0]
    n_rows, n_bitmap_rows = (count or 0 for count in counts)

    offsets = add_running_total(bitmaps.filter("is_sound"), ["block"], "n", "through")
    offsets = materialize(offsets.selectExpr("block", "bits", "through - n AS before"))
    with_offsets = lookup_join(
        rows.selectExpr("*", block_expr), offsets, ["block"], "left"
    )
    numbered = with_offsets.filter("before IS NOT NULL").selectExpr(
        "document", "before + bit_count(bits & ~shiftleft(-1L, int(id & 63))) AS row_no"
    )
    if n_bitmap_rows < n_rows:
        tiebreakers = [
            "xxhash64(to_json(document)) AS hash",
            "monotonically_increasing_id() AS serial",
        ]
        unmatched = materialize(
            with_offsets.filter("before IS NULL").selectExpr(
                "id", *tiebreakers, "document"
            )
        )
        unmatched = number_rows(
            unmatched, unmatched.columns[:-1], "row_no", start=n_bitmap_rows
        )
        numbered = numbered.unionByName(unmatched.select(*numbered.columns))
    return numbered, n_rows
