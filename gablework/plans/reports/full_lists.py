"""Reports without a row limit, published as tables. Each run overwrites the previous output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import EXPORT_TIME
from gablework.plans.reports import standard
from gablework.sources.table import resolve_output_folder, publish


def all_active_listings_by_price(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all active listings, sorted by ascending price and numbered for pagination."""
    ranked = standard.cheapest_listings(spark, data_dir, k=None)
    return publish(ranked, resolve_output_folder(spark, output, "active-listings"))


def all_favorite_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every user's favorite listings, sorted and numbered by username collation key."""
    ranked = standard.rank_favorites(spark, data_dir, k=None).select(
        "row_no",
        "favorite_id",
        "user_id",
        "username",
        "property_id",
        "address",
        "price",
    )
    return publish(ranked, resolve_output_folder(spark, output, "favorite-listings"))


def all_recent_inquiries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = EXPORT_TIME,
    days: int = standard.RECENT_DAYS,
) -> DataFrame:
    """Publish the last ``days`` days of inquiries on available listings, with user and address."""
    recent = standard.read_recent_inquiries(spark, data_dir, now, days)
    enriched = standard.join_users_and_listings(
        recent, *standard.read_inquiry_parents(spark, data_dir)
    ).select(
        "inquiry_id", "username", "property_id", "address", "message", "inquiry_at"
    )
    return publish(enriched, resolve_output_folder(spark, output, "recent-inquiries"))
