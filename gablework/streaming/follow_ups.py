"""Streaming join of inquiries with the favorites that led to them.

Without a watermark, a stream-stream join would keep every row of both streams in the state store.
Instead, events are logged to time-partitioned Parquet, and each batch reads only the partitions
that its rows fall in and the adjacent ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gablework.functions.clock import SECONDS_PER_DAY, seconds_between, time_bucket
from gablework.operators.frames import union_all
from gablework.operators.skew import join_many_to_many
from gablework.plans.analytics.demand import CONVERSION_DAYS, USER_LISTING_KEYS
from gablework.schema import FAVORITES, INQUIRIES
from gablework.session import map_concurrently
from gablework.sources.compaction import compact_when_due
from gablework.sources.division import PartitionSpec
from gablework.sources.scratch import materialize
from gablework.sources.store import read_table
from gablework.sources.table import Table, resolve_output_folder
from gablework.streaming.runtime import (
    build_batch_writer,
    run_available_now,
    replay_as_stream,
)


def track_follow_ups(
    favorites: DataFrame, inquiries: DataFrame, output: str, days: int = CONVERSION_DAYS
) -> tuple[DataStreamWriter, Table]:
    """Match each inquiry with the same user's favorites of that listing in the preceding ``days``.

    Each match is appended to ``output``/result once, in the batch where its second side arrives.
    """
    events = union_all(
        [
            favorites.selectExpr("favorite_id", *USER_LISTING_KEYS, "created_at AS at"),
            inquiries.selectExpr("inquiry_id", *USER_LISTING_KEYS, "inquiry_at AS at"),
        ]
    )
    partition_spec = PartitionSpec("at", f"{days}days")
    partition_expr = partition_spec.key_of("at")
    event_log = Table(
        events.sparkSession, f"{output}/arrivals", events.schema, partition_spec
    )
    result = Table(events.sparkSession, f"{output}/result")

    def process_batch(batch: DataFrame, label: str) -> None:
        new_events = materialize(batch)
        event_log.append(new_events, label)
        partition_keys = new_events.selectExpr(
            f"explode(sequence({partition_expr} - 1, {partition_expr} + 1))"
        ).distinct()
        old_events = event_log.read_filed(
            [row[0] for row in partition_keys.collect()], except_label=label
        )
        matches = [
            _join_follow_ups(new_events, old_events.unionByName(new_events), days),
            _join_follow_ups(old_events, new_events, days),
        ]
        result.append(union_all(matches), label)
        compact_when_due(event_log)

    return build_batch_writer(events, f"{output}/checkpoint", process_batch), result


def stream_inquiries_after_favorite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream favorites and inquiries, matching each inquiry with favorites from the prior week."""
    output = resolve_output_folder(spark, output, "follow-ups")
    streams = map_concurrently(
        spark,
        lambda spec: replay_as_stream(
            read_table(spark, data_dir, spec), f"{output}/landing/{spec.name}"
        ),
        [FAVORITES, INQUIRIES],
    )
    writer, result = track_follow_ups(*streams, output)
    run_available_now(writer)
    return result.read()


def _join_follow_ups(
    favorite_events: DataFrame, inquiry_events: DataFrame, days: int
) -> DataFrame:
    """Range-join favorites to inquiries, with a time bucket in the join key to limit fan-out."""
    window_seconds = days * SECONDS_PER_DAY
    bucket_expr = time_bucket("at", window_seconds)
    favorites = favorite_events.filter("favorite_id IS NOT NULL").selectExpr(
        "favorite_id",
        *USER_LISTING_KEYS,
        "at AS created_at",
        f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS period",
    )
    inquiries = inquiry_events.filter("inquiry_id IS NOT NULL").selectExpr(
        "inquiry_id", *USER_LISTING_KEYS, "at AS inquiry_at", f"{bucket_expr} AS period"
    )
    delay_expr = f"{seconds_between('created_at', 'inquiry_at')} AS delay_seconds"
    candidate_pairs = join_many_to_many(
        favorites, inquiries, [*USER_LISTING_KEYS, "period"]
    )
    matches = candidate_pairs.selectExpr(
        "favorite_id", "inquiry_id", *USER_LISTING_KEYS, delay_expr
    )
    return matches.filter(f"delay_seconds BETWEEN 0 AND {window_seconds}")
