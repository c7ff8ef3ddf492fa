"""Incrementally updated streaming reports. Each writes its table to ``output``/result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gablework.functions.clock import EXPORT_TIME
from gablework.functions.text import collation_key
from gablework.operators.frames import aggregate_by
from gablework.operators.ranking import top_k_per_group
from gablework.operators.sizing import fits_broadcast, materialize_for_stats
from gablework.operators.skew import lookup_join
from gablework.plans.reports import standard
from gablework.schema import INQUIRIES, LISTINGS
from gablework.sources.compaction import compact_when_due
from gablework.sources.store import read_table
from gablework.sources.table import Table, resolve_output_folder
from gablework.streaming.keyed_table import KeyedTable
from gablework.streaming.runtime import (
    build_batch_writer,
    run_available_now,
    replay_as_stream,
)

_REPORT_COLUMNS = ("inquiry_id", "username", "address", "message", "inquiry_at")


def track_city_sizes(
    listings: DataFrame, output: str
) -> tuple[DataStreamWriter, KeyedTable]:
    """Count a stream of listings per normalized city name and flag the popular cities."""
    city_counts = aggregate_by(
        listings,
        [f"{collation_key('city')} AS city_key"],
        "min(city) AS city",
        "count(*) AS listing_count",
        "max(listing_at) AS latest_listing_at",
        f"count(*) > {standard.POPULARITY_THRESHOLD} AS popular",
    )
    return _build_upsert_writer(city_counts, ["city_key"], output)


def track_daily_inquiries(
    inquiries: DataFrame, output: str
) -> tuple[DataStreamWriter, KeyedTable]:
    """Count a stream of inquiries per listing and UTC day. Late rows count toward their event day."""
    daily_counts = aggregate_by(
        inquiries,
        ["property_id", "CAST(inquiry_at AS DATE) AS inquiry_day"],
        "count(*) AS inquiry_count",
        "count(agent_id) AS with_agent_count",
        "max(inquiry_at) AS last_inquiry_at",
    )
    return _build_upsert_writer(daily_counts, ["property_id", "inquiry_day"], output)


def track_recent_inquiries(
    inquiries: DataFrame,
    data_dir: str,
    output: str,
    k: int = 10,
    now: datetime = EXPORT_TIME,
) -> tuple[DataStreamWriter, Table]:
    """Maintain each city's ``k`` latest inquiries on the available listings in ``data_dir``.

    The result table is also the state: each batch is ranked against only its ``k`` rows per city.
    """
    spark = inquiries.sparkSession
    users, listings = standard.read_inquiry_parents(
        spark, data_dir, ["address", "city"]
    )
    result = Table(spark, f"{output}/result")

    def process_batch(batch: DataFrame, label: str) -> None:
        df = batch
        for parent_df, join_key in ((listings, "property_id"), (users, "user_id")):
            # Batches are usually small, so broadcast them to avoid shuffling large parent tables.
            df = lookup_join(
                df if fits_broadcast(parent_df) else materialize_for_stats(df),
                parent_df,
                [join_key],
            )
        df = df.selectExpr(f"{collation_key('city')} AS city_key", *_REPORT_COLUMNS)
        if result.exists():
            df = df.unionByName(result.read().drop("row_no"))
        latest_inquiries = top_k_per_group(df, ["city_key"], standard.NEWEST_FIRST, k)
        latest_inquiries = latest_inquiries.select(
            "city_key", "row_no", *_REPORT_COLUMNS
        )
        result.replace(latest_inquiries, label)
        compact_when_due(Table(spark, result.path, latest_inquiries.schema))

    is_recent = standard.build_recency_filter(now, standard.RECENT_DAYS).on_rows
    recent_inquiries = inquiries.filter(is_recent).select(*standard.INQUIRY_COLUMNS)
    return (
        build_batch_writer(recent_inquiries, f"{output}/checkpoint", process_batch),
        result,
    )


def stream_popular_cities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the listings, maintaining each city's listing count and popularity flag."""
    output = resolve_output_folder(spark, output, "city-sizes")
    listings = read_table(spark, data_dir, LISTINGS)
    writer, result = track_city_sizes(
        replay_as_stream(listings, f"{output}/landing"), output
    )
    run_available_now(writer, state_for=listings.select("city"))
    return result.read()


def stream_daily_inquiries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the inquiries, maintaining counts per listing and day, including late data."""
    output = resolve_output_folder(spark, output, "daily-inquiries")
    inquiries = read_table(spark, data_dir, INQUIRIES)
    writer, result = track_daily_inquiries(
        replay_as_stream(inquiries, f"{output}/landing"), output
    )
    run_available_now(writer, state_for=inquiries)
    return result.read()


def stream_recent_inquiries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = EXPORT_TIME,
) -> DataFrame:
    """Stream the inquiries, maintaining each city's ten latest on available listings."""
    output = resolve_output_folder(spark, output, "newest-inquiries")
    stream = replay_as_stream(
        read_table(spark, data_dir, INQUIRIES), f"{output}/landing"
    )
    writer, result = track_recent_inquiries(stream, data_dir, output, now=now)
    run_available_now(writer)
    return result.read()


def _build_upsert_writer(
    aggregates: DataFrame, keys: list[str], output: str
) -> tuple[DataStreamWriter, KeyedTable]:
    result = KeyedTable(
        aggregates.sparkSession, f"{output}/result", aggregates.schema, keys
    )
    writer = build_batch_writer(
        aggregates, f"{output}/checkpoint", lambda updates, _: result.merge(updates)
    )
    return writer.outputMode("update"), result
