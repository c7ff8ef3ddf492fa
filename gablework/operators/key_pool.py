"""Reproducible, uniform sampling of existing ids from a parent table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gablework.functions.draws import SeededRandom
from gablework.functions.text import literal
from gablework.operators.numbering import number_rows
from gablework.operators.skew import lookup_join

_PERMUTATION_ROUNDS = 4


@dataclass(frozen=True)
class KeyPool:
    """A parent table's ids, indexed by position from 0 to ``size`` - 1.

    Sampling a position rather than a value in the id range avoids gaps. Contiguous ids are computed
    as an offset from ``first_id``; otherwise the ``positions`` table maps positions to ids.
    """

    size: int
    first_id: int = 1
    positions: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("Ids can't be drawn from an empty parent table.")

    @classmethod
    def of(cls, parent: DataFrame, key: str) -> KeyPool:
        """Build a pool from a table's primary keys."""
        ids = parent.selectExpr(f"{key} AS _parent_id")
        size, min_id, max_id = ids.selectExpr(
            "count(*)", "min(_parent_id)", "max(_parent_id)"
        ).first()
        if size == 0 or max_id - min_id + 1 == size:
            return cls(size, min_id)
        return cls(size, min_id, number_rows(ids, ["_parent_id"], "_position", start=0))

    def resolve(
        self, df: DataFrame, column: str, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Replace the positions in ``column`` with their ids. Nulls are preserved."""
        if self.positions is None:
            return df.withColumn(column, expr(f"{literal(self.first_id)} + {column}"))
        ids = self.positions.withColumnRenamed("_position", column)
        joined = lookup_join(df, ids, [column], "left", skewed_like)
        return joined.drop(column).withColumnRenamed("_parent_id", column)

    def draw(self, df: DataFrame, column: str, rng: SeededRandom) -> DataFrame:
        """Add ``column`` with one id per row, sampled with replacement."""
        position_expr = f"{rng.below(column, self.size)} AS {column}"
        return self.resolve(df.selectExpr("*", position_expr), column)


def sample_distinct_pairs(
    df: DataFrame,
    rng: SeededRandom,
    left: tuple[str, KeyPool],
    right: tuple[str, KeyPool],
) -> DataFrame:
    """Add two id columns such that every row gets a distinct pair.

    ``rng.row`` must be a zero-based row number below the number of possible pairs. It indexes a
    cell in the grid of all pairs, which a Feistel network then permutes (Black and Rogaway,
    CT-RSA 2002). Like rejection sampling, this samples without replacement, but it needs neither
    a shuffle nor a second pass, even when every pair is used.
    """
    (left_column, left_pool), (right_column, right_pool) = left, right
    cells = df.selectExpr(
        "*",
        f"pmod({rng.row}, {left_pool.size}) AS {left_column}",
        f"{rng.row} DIV {left_pool.size} AS {right_column}",
    )
    for round_index in range(_PERMUTATION_ROUNDS):
        for target, pool, source in (
            (right_column, right_pool, left_column),
            (left_column, left_pool, right_column),
        ):
            shift = SeededRandom(rng.seed, rng.subject, source).below(
                f"{target} {round_index}", pool.size
            )
            cells = cells.withColumn(
                target, expr(f"pmod({target} + {shift}, {pool.size})")
            )
    return right_pool.resolve(
        left_pool.resolve(cells, left_column), right_column, skewed_like=cells
    )
