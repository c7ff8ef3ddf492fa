"""Table partitioning and filter conditions that support partition pruning.

A partition is a folder named ``filed_under=<key>``. The key is derived from a column that remains
in the data files, so values round-trip exactly and partitioning does not change the table's schema.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import DataType, LongType, StringType

from gablework.functions.clock import SECONDS_PER_DAY, timestamp_literal, time_bucket
from gablework.functions.text import literal

PARTITION_COLUMN = "filed_under"

_NULL_KEY, _HASHED_KEY = "no-value", "sha256-"
# For tables partitioned by value: whether a key is unhashed and, if so, the value it represents.
IS_UNHASHED_KEY = f"NOT startswith({PARTITION_COLUMN}, '{_HASHED_KEY}')"
PARTITION_VALUE_EXPR = (
    f"IF({PARTITION_COLUMN} = '{_NULL_KEY}', NULL, {PARTITION_COLUMN})"
)

_PLAIN_VALUE_PATTERN = literal(r"\A[a-z]{1,32}\z")


@dataclass(frozen=True)
class PartitionSpec:
    """A partitioning scheme with one partition per ``unit`` of ``column``.

    The unit is ``value`` for a low-cardinality string column. For a timestamp column it is the UTC
    calendar ``month`` or a fixed interval such as ``7days``.
    """

    column: str
    unit: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+\.(value|month|[1-9]\d*days)", str(self), re.ASCII):
            raise ValueError(f"A table can't be divided by {self}.")

    def __str__(self) -> str:
        return f"{self.column}.{self.unit}"

    @classmethod
    def parse(cls, text: str | None) -> PartitionSpec | None:
        """Parse the ``column.unit`` form produced by ``str``. Return None for empty input."""
        return cls(*text.partition(".")[::2]) if text else None

    @property
    def is_by_time(self) -> bool:
        return self.unit != "value"

    @property
    def key_type(self) -> DataType:
        return LongType() if self.is_by_time else StringType()

    def key_of(self, value: str) -> str:
        """Return SQL for the partition key of ``value``. Time-based keys sort chronologically.

        Strings other than short lowercase words are hashed: Spark would read an empty string as
        null, and a file system may be case-insensitive or limit name length.
        """
        if self.unit == "month":
            return f"(year({value}) * 100L + month({value}))"
        if self.is_by_time:
            return time_bucket(
                value, int(self.unit.removesuffix("days")) * SECONDS_PER_DAY
            )
        return (
            f"CASE WHEN {value} IS NULL THEN '{_NULL_KEY}' WHEN {value} RLIKE {_PLAIN_VALUE_PATTERN} "
            f"THEN {value} ELSE concat('{_HASHED_KEY}', sha2({value}, 256)) END"
        )

    def name_of(self, value: str) -> str:
        """Return SQL for the display name of the partition containing ``value``.

        For example: ``status=sold``, ``month=2024-01`` or ``no_status``.
        """
        if self.unit == "month":
            display_value = (
                f"left(string(date({value})), length(string(date({value}))) - 3)"
            )
        else:
            display_value = self.key_of(value) if self.is_by_time else value
        field_name = self.unit if self.is_by_time else self.column
        return f"coalesce(concat('{field_name}=', {display_value}), 'no_{field_name}')"


@dataclass(frozen=True)
class OneOf:
    """Matches rows whose string ``column`` exactly equals one of ``values``. None matches null."""

    column: str
    values: tuple[str | None, ...]

    @property
    def on_rows(self) -> str:
        comparisons = (
            "IS NULL" if value is None else f"= {literal(value)}"
            for value in self.values
        )
        return " OR ".join(f"{self.column} {comparison}" for comparison in comparisons)

    def on_partitions(self, partition_spec: PartitionSpec) -> str:
        keys = (
            partition_spec.key_of(f"string({literal(value)})") for value in self.values
        )
        return f"{PARTITION_COLUMN} IN ({', '.join(keys)})"


@dataclass(frozen=True)
class Since:
    """Matches rows whose timestamp ``column`` is at or after ``moment``."""

    column: str
    moment: datetime

    @property
    def on_rows(self) -> str:
        return f"{self.column} >= {timestamp_literal(self.moment)}"

    def on_partitions(self, partition_spec: PartitionSpec) -> str:
        return f"{PARTITION_COLUMN} >= {partition_spec.key_of(timestamp_literal(self.moment))}"


@dataclass(frozen=True)
class Before:
    """Matches rows whose timestamp ``column`` is strictly before ``moment``."""

    column: str
    moment: datetime

    @property
    def on_rows(self) -> str:
        return f"{self.column} < {timestamp_literal(self.moment)}"

    def on_partitions(self, partition_spec: PartitionSpec) -> str:
        return f"{PARTITION_COLUMN} <= {partition_spec.key_of(timestamp_literal(self.moment))}"


Condition = OneOf | Since | Before
