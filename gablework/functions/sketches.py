"""Fixed-size, mergeable sketches."""

from __future__ import annotations

# 2 ** 14 registers take at most 16 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(expr: str) -> str:
    """Aggregate a column of any type into a HyperLogLog sketch, ignoring nulls."""
    return (
        f"hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {_REGISTER_BITS})"
    )
