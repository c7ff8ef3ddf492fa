"""Bitmap-based membership tests and rank lookups for a parent table's ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gablework.operators.frames import aggregate_by
from gablework.operators.sizing import materialize_for_stats
from gablework.operators.skew import lookup_join
from gablework.sources.scratch import materialize


def id_block_start(id_expr: str) -> str:
    """Return a SQL expression that rounds an id down to the start of its 64-id block."""
    return f"({id_expr} & -64)"


def id_bitmap_agg(id_expr: str) -> str:
    """Return a SQL aggregate that builds a bitmap of the ids present in one block."""
    return f"bit_or(shiftleft(1L, int({id_expr} & 63)))"


def has_unique_non_null_ids(df: DataFrame, key: str) -> bool:
    """Return whether all ids are unique and non-null. Only bitmaps are shuffled."""
    is_valid_expr = f"count(*) <=> bit_count({id_bitmap_agg(key)}) AS is_sound"
    return (
        aggregate_by(df, [id_block_start(key)], is_valid_expr)
        .filter("NOT is_sound")
        .isEmpty()
    )


@dataclass(frozen=True)
class IdSet:
    """A table's ids, stored as one bitmap per block of 64 ids.

    Auto-increment ids are nearly dense, so this has about 1/64 as many rows as the table. It can be
    broadcast for much larger tables, and shuffles far less data when it is too big to broadcast.
    """

    bitmaps: DataFrame

    @classmethod
    def of(cls, parent: DataFrame, key: str) -> IdSet:
        bitmaps = aggregate_by(
            parent,
            [f"{id_block_start(key)} AS _block"],
            f"{id_bitmap_agg(key)} AS _bits",
        )
        return cls(materialize_for_stats(bitmaps))

    def mark(
        self,
        df: DataFrame,
        column: str,
        output_column: str,
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``output_column``: whether the id in ``column`` is in the set (null for null ids)."""
        block_expr = f"{id_block_start(column)} AS _block"
        skew_reference = (
            None if skewed_like is None else skewed_like.selectExpr(block_expr)
        )
        joined = lookup_join(
            df.selectExpr("*", block_expr),
            self.bitmaps,
            ["_block"],
            "left",
            skew_reference,
        )
        exists_expr = f"bit_get(coalesce(_bits, 0L), int({column} & 63)) = 1"
        return joined.selectExpr(
            "* EXCEPT (_block, _bits)", f"{exists_expr} AS {output_column}"
        )

    def keep(
        self, df: DataFrame, column: str, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose id in ``column`` is in the set."""
        return (
            self.mark(df, column, "_exists", skewed_like)
            .filter("_exists")
            .drop("_exists")
        )


@dataclass(frozen=True)
class IdRanks:
    """A lookup from id to row number for ``size`` rows numbered consecutively in id order.

    Like ``IdSet``, it stores one bitmap per block of ids, along with the block's first row number.
    Bitmaps can't represent duplicate ids, so if there are any, each row gets its own block.
    """

    blocks: DataFrame
    width: int
    size: int

    @classmethod
    def of(cls, numbered: DataFrame, key: str, rank_column: str) -> IdRanks:
        if not has_unique_non_null_ids(numbered, key):
            blocks = numbered.selectExpr(
                f"{key} AS _block", "1L AS _bits", f"{rank_column} AS _first"
            )
            return cls(blocks, 1, numbered.count())
        agg_exprs = [f"{id_bitmap_agg(key)} AS _bits", f"min({rank_column}) AS _first"]
        blocks = aggregate_by(
            numbered, [f"{id_block_start(key)} AS _block"], *agg_exprs
        )
        return cls(materialize(blocks), 64, numbered.count())

    def attach(
        self, df: DataFrame, column: str, output_column: str, skewed_like: DataFrame
    ) -> DataFrame:
        """Add ``output_column``: the row number of the id in ``column``, with left join semantics."""
        block_expr = f"{column} & {-self.width} AS _block"
        skew_reference = skewed_like.selectExpr(block_expr)
        joined = lookup_join(
            df.selectExpr("*", block_expr),
            self.blocks,
            ["_block"],
            "left",
            skew_reference,
        )
        id_mask = f"shiftleft(1L, int({column} & {self.width - 1}))"
        lower_bits_mask = f"~shiftleft(-1L, int({column} & {self.width - 1}))"
        rank_expr = f"IF((_bits & {id_mask}) <> 0, _first + bit_count(_bits & {lower_bits_mask}), NULL)"
        return joined.selectExpr(
            "* EXCEPT (_block, _bits, _first)", f"{rank_expr} AS {output_column}"
        )
