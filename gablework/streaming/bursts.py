"""Streaming detection of users who send many inquiries in quick succession."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gablework.functions.clock import SECONDS_PER_DAY, add_seconds
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.sessions import sessionize
from gablework.operators.skew import lookup_join
from gablework.schema import INQUIRIES
from gablework.session import run_concurrently
from gablework.sources.compaction import compact_when_due
from gablework.sources.division import PartitionSpec
from gablework.sources.scratch import materialize
from gablework.sources.store import read_table
from gablework.sources.table import Table, resolve_output_folder
from gablework.streaming.keyed_table import KeyedTable
from gablework.streaming.runtime import (
    build_batch_writer,
    run_available_now,
    replay_as_stream,
)

BURST_GAP_SECONDS = 30 * 60
BURST_MIN_INQUIRIES = 3

_WEEK_UNIT = "7days"
_BURST_SCHEMA = (
    "user_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "inquiry_count bigint, listing_count bigint"
)


class BurstTable:
    """Detected bursts, each stored in every weekly partition that it overlaps."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(f"{_BURST_SCHEMA}, during timestamp_ntz")
        keys = ["user_id", "first_at", "during"]
        partition_spec = PartitionSpec("during", _WEEK_UNIT)
        self._filed = KeyedTable(spark, path, schema, keys, division=partition_spec)
        self._columns = schema.names[:-1]

    def read(self) -> DataFrame:
        return self._filed.read().filter("during = first_at").drop("during")

    def during(self, weeks: Collection[int], users: DataFrame) -> DataFrame:
        """Return the bursts of ``users``, with one row per overlapping ``week`` in ``weeks``."""
        bursts = self._filed.read(among=users, partitions=weeks)
        return bursts.selectExpr(*self._columns, f"{_week_key_expr('during')} AS week")

    def merge(self, updates: DataFrame, replaced: DataFrame) -> None:
        def explode_by_week(bursts: DataFrame) -> DataFrame:
            offset_seconds = (
                f"(week - {_week_key_expr('first_at')}) * {7 * SECONDS_PER_DAY}"
            )
            weekly_bursts = _explode_weeks(
                bursts.toDF(*self._columns), "first_at", "last_at"
            )
            return weekly_bursts.selectExpr(
                *self._columns, f"{add_seconds('first_at', offset_seconds)} AS during"
            )

        self._filed.merge(explode_by_week(updates), explode_by_week(replaced))


def track_bursts(
    inquiries: DataFrame, output: str
) -> tuple[DataStreamWriter, BurstTable]:
    """Maintain a table of bursts: three or more inquiries by one user, at most 30 minutes apart.

    Events are logged to ``output``/events, partitioned by week. Each batch recomputes only the
    affected time ranges of its own users, and reads only those partitions of the log and the
    result, so a late event can extend a burst or merge two at no extra cost.
    """
    spark = inquiries.sparkSession
    events = inquiries.select("inquiry_id", "user_id", "property_id", "inquiry_at")
    event_log = Table(
        spark,
        f"{output}/events",
        events.schema,
        PartitionSpec("inquiry_at", _WEEK_UNIT),
    )
    bursts = BurstTable(spark, f"{output}/result")

    def process_batch(batch: DataFrame, label: str) -> None:
        _, (stale_bursts, recompute_ranges) = run_concurrently(
            spark,
            lambda: event_log.append(batch, label),
            lambda: _find_affected_bursts(batch, bursts),
        )
        if not (weeks := _collect_weeks(recompute_ranges)):
            return
        candidate_events = event_log.read_filed(weeks).selectExpr(
            "*", f"{_week_key_expr('inquiry_at')} AS week"
        )
        spans_expr = "collect_list(struct(start, end)) AS spans"
        spans = aggregate_by(recompute_ranges, ["user_id", "week"], spans_expr)
        events_in_range = lookup_join(
            candidate_events, materialize(spans), ["user_id", "week"]
        ).filter("exists(spans, span -> inquiry_at BETWEEN span.start AND span.end)")
        detected_bursts = sessionize(
            materialize(events_in_range.select(*events.columns)),
            "user_id",
            "inquiry_at",
            "property_id",
            BURST_GAP_SECONDS,
            BURST_MIN_INQUIRIES,
        )
        bursts.merge(detected_bursts, replaced=stale_bursts)
        compact_when_due(event_log)

    return build_batch_writer(events, f"{output}/checkpoint", process_batch), bursts


def stream_inquiry_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the inquiries, finding users who send three or more in quick succession."""
    output = resolve_output_folder(spark, output, "bursts")
    stream = replay_as_stream(
        read_table(spark, data_dir, INQUIRIES), f"{output}/landing"
    )
    writer, bursts = track_bursts(stream, output)
    run_available_now(writer)
    return bursts.read()


def _week_key_expr(time_col: str) -> str:
    return PartitionSpec(time_col, _WEEK_UNIT).key_of(time_col)


def _collect_weeks(ranges: DataFrame) -> list[int]:
    return [row.week for row in ranges.select("week").distinct().collect()]


def _explode_weeks(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return ranges.selectExpr(
        "*",
        f"explode(sequence({_week_key_expr(start_col)}, {_week_key_expr(end_col)})) AS week",
    )


def _find_affected_bursts(
    new_events: DataFrame, bursts: BurstTable
) -> tuple[DataFrame, DataFrame]:
    """Return the bursts that new events may change, and the ranges to recompute by user and week.

    A session too short to be a burst lies within ``padding_seconds`` of any event that extends it.
    An existing burst can be of any length, so each range is widened to cover those it overlaps.
    """
    padding_seconds = (BURST_MIN_INQUIRIES - 1) * BURST_GAP_SECONDS
    padded_ranges = aggregate_by(
        new_events,
        ["user_id", f"{_week_key_expr('inquiry_at')} AS stretch"],
        f"{add_seconds('min(inquiry_at)', -padding_seconds)} AS start",
        f"{add_seconds('max(inquiry_at)', padding_seconds)} AS end",
    )
    padded_ranges = materialize(_explode_weeks(padded_ranges, "start", "end"))
    existing_bursts = bursts.during(
        _collect_weeks(padded_ranges), padded_ranges.select("user_id")
    )
    affected_bursts = existing_bursts.join(padded_ranges, ["user_id", "week"])
    affected_bursts = materialize(
        affected_bursts.filter("first_at <= end AND last_at >= start")
    )
    burst_ranges = affected_bursts.selectExpr(
        "user_id", "stretch", "first_at AS start", "last_at AS end"
    )
    recompute_ranges = aggregate_by(
        union_all([padded_ranges, burst_ranges]),
        ["user_id", "stretch"],
        "min(start) AS start",
        "max(end) AS end",
    )
    recompute_ranges = materialize(_explode_weeks(recompute_ranges, "start", "end"))
    return (
        affected_bursts.select(*existing_bursts.columns).drop("week").distinct(),
        recompute_ranges,
    )
