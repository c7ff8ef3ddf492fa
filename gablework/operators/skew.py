"""Salted joins and row expansion that keep tasks balanced under key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from gablework.functions.text import literals
from gablework.operators.sizing import (
    MEGABYTE,
    fits_broadcast,
    get_shuffle_partitions,
    tasks_for,
)

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_PIECE = 20_000
# Sample fraction for estimating key frequencies. It affects partitioning only, never results.
PROBE_SHARE = 0.01


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes a key, which may be composite or null."""
    return f"xxhash64({', '.join(keys)})"


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``keys``. ``pieces`` maps each ``key_hash`` to its salt bucket count."""

    keys: tuple[str, ...]
    pieces: dict[int, int]
    column: str = "_piece"

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_bucket: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling ``rows`` in one scan of the key columns.

        The most frequent keys are salted, up to eight per shuffle partition. Any key beyond that
        limit holds under an eighth of an average partition's rows, so it can't cause skew.
        """
        rows_per_bucket = rows_per_bucket or ROWS_PER_PIECE
        fraction = min(1.0, PROBE_SHARE * ROWS_PER_PIECE / rows_per_bucket)
        counts = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(expr(key_hash(keys)))
            .count()
        )
        threshold = rows_per_bucket * fraction
        limit = 8 * get_shuffle_partitions(rows)
        hot_counts = (
            counts.filter(f"count > {threshold}").orderBy(desc("count")).limit(limit)
        )
        buckets = {
            key: min(limit, math.ceil(count / threshold))
            for key, count in hot_counts.collect()
        }
        return cls(tuple(keys), buckets)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_hot(self) -> str:
        return f"{key_hash(self.keys)} IN ({literals(self.pieces)})"

    @property
    def join_keys(self) -> list[str]:
        """The join keys, including the salt column if any key is hot."""
        return [*self.keys, self.column] if self else list(self.keys)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row of a hot key to a salt bucket by hashing the row's content."""
        if not self:
            return rows
        salt_expr = f"IF({self.is_hot}, pmod(xxhash64(*), {self._piece_count}), 0L)"
        return rows.selectExpr("*", f"{salt_expr} AS {self.column}")

    def copy(self, parents: DataFrame) -> DataFrame:
        """Replicate the parent rows of each hot key once per salt bucket."""
        if not self:
            return parents
        max_salt = f"IF({self.is_hot}, {self._piece_count} - 1, 0L)"
        return parents.selectExpr(
            "*", f"explode(sequence(0L, {max_salt})) AS {self.column}"
        )

    @property
    def _piece_count(self) -> str:
        entries = literals(number for entry in self.pieces.items() for number in entry)
        return f"map({entries})[{key_hash(self.keys)}]"


def lookup_join(
    rows: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join to ``parents``, which has few rows per key.

    If Spark can broadcast a side, there is no shuffle and skew is harmless. Otherwise hot keys,
    including null, are salted, and only their parent rows are replicated. The salt is a hash of the
    row's content, so rows should include an id. ``skewed_like`` is a DataFrame with the same key
    distribution that is cheaper to sample than ``rows``, such as their source table.
    Join keys must have the same names and types on both sides.
    """
    if fits_broadcast(parents) or (how == "inner" and fits_broadcast(rows)):
        return rows.join(parents, list(keys), how)
    hot_keys = HotKeys.of(rows if skewed_like is None else skewed_like, keys)
    return (
        hot_keys.deal(rows)
        .join(hot_keys.copy(parents), hot_keys.join_keys, how)
        .drop(hot_keys.column)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting the hot keys of each side."""
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(keys))
    left_hot_keys = HotKeys.of(left, keys)
    right_hot_keys = replace(HotKeys.of(right, keys), column="_right_piece")
    joined = right_hot_keys.copy(left_hot_keys.deal(left)).join(
        left_hot_keys.copy(right_hot_keys.deal(right)),
        list(dict.fromkeys(left_hot_keys.join_keys + right_hot_keys.join_keys)),
    )
    return joined.drop(left_hot_keys.column, right_hot_keys.column)


def repeat_rows(rows: DataFrame, count_expr: str, name: str) -> DataFrame:
    """Repeat each row ``count_expr`` times (must be >= 1), numbering copies from 1 in ``name``.

    Copies are generated in chunks, so a row with a high repeat count is spread across many tasks.
    """
    chunks = rows.selectExpr(
        "*", f"explode(sequence(1L, {count_expr}, {ROWS_PER_PIECE})) AS _from"
    )
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism, tasks_for(rows, MEGABYTE)
    )
    copies = f"explode(sequence(_from, least(_from + {ROWS_PER_PIECE - 1}, {count_expr}))) AS {name}"
    return chunks.repartition(n_tasks, *chunks.columns).selectExpr(
        "* EXCEPT (_from)", copies
    )
