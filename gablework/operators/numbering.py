"""Global row numbers and running totals, without moving all rows to a single partition.

Rows are sorted into range partitions and materialized, which keeps the partitioning stable even if
executors are lost. Each partition then numbers its own rows, and only one subtotal per partition is
collected to compute the offsets. Every ``order`` in this module must be free of ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gablework.functions.text import literal, literals
from gablework.operators.frames import sort_keys, aggregate_by
from gablework.operators.skew import HotKeys
from gablework.sources.scratch import checkpoint, materialize

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
_PARTITION_ID_EXPR = f"int(shiftright(_address, {_ROW_OFFSET_BITS}))"
_ROW_OFFSET_EXPR = f"(_address & {2**_ROW_OFFSET_BITS - 1})"


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
    keep_order: bool = False,
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers from ``start``, ordered by ``order``.

    With ``keep_order``, the result also stays sorted, so it can be written without another sort.
    """
    if keep_order:
        partitioned = checkpoint(_range_partition(rows, order))
        offset = _partition_offset_expr(partitioned, "1")
    else:
        partitioned = materialize(_range_partition(rows, order))
        offset = (
            _partition_offset_expr(partitioned, "1")
            if len(partitioned.inputFiles()) > 1
            else "0"
        )
    return partitioned.selectExpr(
        "* EXCEPT (_address)",
        f"{literal(start)} + {offset} + {_ROW_OFFSET_EXPR} AS {name}",
    )


def add_running_total(
    rows: DataFrame, order: Sequence[str], weight: str, name: str
) -> DataFrame:
    """Add column ``name`` with the inclusive cumulative sum of the integer ``weight``."""
    partitioned = materialize(_range_partition(rows, order))
    offset = (
        _partition_offset_expr(partitioned, weight)
        if len(partitioned.inputFiles()) > 1
        else "0"
    )
    local_sum = (
        f"sum({weight}) OVER (PARTITION BY {_PARTITION_ID_EXPR} ORDER BY _address)"
    )
    return partitioned.selectExpr(
        "* EXCEPT (_address)", f"{offset} + {local_sum} AS {name}"
    )


def add_group_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group of ``keys``.

    Regular groups use a window. Hot keys, which a window would send to one task each, are numbered
    across range partitions. ``skewed_like`` is a cheaper DataFrame to sample for hot keys.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    row_number_expr = f"bigint(row_number() OVER ({window})) AS {name}"
    hot_keys = HotKeys.of(rows if skewed_like is None else skewed_like, keys)
    if not hot_keys:
        return rows.selectExpr("*", row_number_expr)

    numbered = number_rows(rows.filter(hot_keys.is_hot), [*keys, *order], "_number")
    numbered = numbered.selectExpr("*", f"struct({', '.join(keys)}) AS _group")
    # One row per hot key, so the size of this broadcast is bounded.
    group_starts = broadcast(
        aggregate_by(numbered, ["_group"], "min(_number) AS _start")
    )
    hot_rows = numbered.join(group_starts, "_group").selectExpr(
        *rows.columns, f"_number - _start + 1 AS {name}"
    )
    return (
        rows.filter(f"NOT {hot_keys.is_hot}")
        .selectExpr("*", row_number_expr)
        .unionByName(hot_rows)
    )


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    ordered = rows.orderBy(*sort_keys(order))
    return ordered.selectExpr("*", "monotonically_increasing_id() AS _address")


def _partition_offset_expr(partitioned: DataFrame, weight: str) -> str:
    totals = dict(
        aggregate_by(partitioned, [_PARTITION_ID_EXPR], f"sum({weight})").collect()
    )
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return f"array({literals(offsets)})[{_PARTITION_ID_EXPR}]"
