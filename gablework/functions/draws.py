"""Deterministic pseudorandom values derived from a seed, a tag and a row key.

Spark's ``rand`` depends on partitioning and can change on task retry. Hashing (seed, tag, row)
gives the same value on any cluster. Different tags produce independent values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from gablework.functions.clock import SECONDS_PER_DAY, add_seconds, timestamp_literal
from gablework.functions.text import literal, literals

DEFAULT_SEED = 12345


@dataclass(frozen=True)
class SeededRandom:
    """Random expression builder namespaced by ``subject``; ``row`` lists the row key columns."""

    seed: int
    subject: str
    row: str

    def bits(self, tag: str) -> str:
        """Generate 64 random bits."""
        stream_seed = f"xxhash64({literals([self.seed, self.subject, tag])})"
        return f"xxhash64({stream_seed}, {self.row})"

    def below(self, tag: str, bound: int | str) -> str:
        """Generate a uniform integer in ``[0, bound)``."""
        return f"pmod({self.bits(tag)}, {bound})"

    def integer(self, tag: str, low: int, high: int) -> str:
        """Generate a uniform integer between ``low`` and ``high``, inclusive."""
        return f"({literal(low)} + {self.below(tag, high - low + 1)})"

    def fraction(self, tag: str) -> str:
        """Generate a uniform double in the open interval (0, 1)."""
        return f"((shiftrightunsigned({self.bits(tag)}, 12) + 0.5D) / {2**52}D)"

    def chance(self, tag: str, probability: float) -> str:
        """Generate a boolean that is true with the given probability."""
        return f"({self.fraction(tag)} < {float(probability)}D)"

    def choice(self, tag: str, values: Sequence[str]) -> str:
        """Sample one of ``values`` uniformly."""
        return f"array({literals(values)})[int({self.below(tag, len(values))})]"

    def digits(self, tag: str, length: int) -> str:
        """Generate a zero-padded string of ``length`` digits (at most 15)."""
        return f"lpad(string({self.below(tag, 10**length)}), {length}, '0')"

    def past(self, tag: str, now: datetime, days: int) -> str:
        """Generate a uniform timestamp, at second precision, in the ``days`` before ``now``."""
        return add_seconds(
            timestamp_literal(now), "-" + self.integer(tag, 1, days * SECONDS_PER_DAY)
        )
