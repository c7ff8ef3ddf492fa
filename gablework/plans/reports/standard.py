"""The six standard reports.

Each returns its top ``k`` rows in order, numbered by ``row_no``, or all rows if ``k`` is None.
Ties are broken by ascending id, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import EXPORT_TIME
from gablework.functions.text import collation_key, literal
from gablework.operators.frames import aggregate_by
from gablework.operators.ranking import build_shortlist, top_k, top_k_of_join
from gablework.operators.skew import lookup_join
from gablework.schema import FAVORITES, IMAGES, INQUIRIES, LISTINGS, USERS
from gablework.sources.division import OneOf, Since
from gablework.sources.store import read_table

POPULARITY_THRESHOLD = 1000
RECENT_DAYS = 30
NEWEST_FIRST = ("inquiry_at DESC", "inquiry_id")
INQUIRY_COLUMNS = ("inquiry_id", "user_id", "property_id", "message", "inquiry_at")
# Listings with a null status are treated as available.
AVAILABLE_FILTER = OneOf("status", ("active", None))


def cheapest_listings(
    spark: SparkSession, data_dir: str, k: int | None = 10, status: str = "active"
) -> DataFrame:
    """Return the cheapest listings with the given status."""
    listings = read_table(spark, data_dir, LISTINGS, OneOf("status", (status,)))
    columns = ["property_id", "address", "city", "price", "property_type"]
    return top_k(listings.select(*columns), ["price", "property_id"], k).select(
        "row_no", *columns
    )


def listings_per_user(
    spark: SparkSession, data_dir: str, k: int | None = 10
) -> DataFrame:
    """Rank users by listing count across all statuses. Users with no listings get a count of 0."""
    users = read_table(spark, data_dir, USERS).select("user_id", "username")
    owner_ids = read_table(spark, data_dir, LISTINGS).selectExpr("owner_id AS user_id")
    return _rank_by_child_count(users, owner_ids, "user_id", "listing_count", k)


def popular_cities(
    spark: SparkSession,
    data_dir: str,
    k: int | None = 10,
    more_than: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Rank the cities with over ``more_than`` listings by listing count.

    Names with the same collation key are grouped and displayed as the minimum name. Pre-aggregating
    by raw name means the key is computed once per distinct name rather than once per listing.
    """
    raw_city_counts = read_table(spark, data_dir, LISTINGS).groupBy("city").count()
    cities = aggregate_by(
        raw_city_counts,
        [f"{collation_key('city')} AS city_key"],
        "min(city) AS city",
        "sum(count) AS listing_count",
    )
    popular = cities.filter(f"listing_count > {literal(more_than)}")
    ranked = top_k(popular, ["listing_count DESC", "city_key"], k)
    return ranked.select("row_no", "city", "listing_count")


def favorite_listings(
    spark: SparkSession, data_dir: str, k: int | None = 10
) -> DataFrame:
    """Return non-orphaned favorites with address and price, sorted by username collation key."""
    ranked = rank_favorites(spark, data_dir, k)
    return ranked.select("row_no", "favorite_id", "username", "address", "price")


def most_photographed(
    spark: SparkSession, data_dir: str, k: int | None = 10
) -> DataFrame:
    """Rank listings by image count. Listings with no images get a count of 0."""
    listings = read_table(spark, data_dir, LISTINGS)
    listings = listings.select("property_id", "address", "city", "price")
    images = read_table(spark, data_dir, IMAGES)
    return _rank_by_child_count(listings, images, "property_id", "image_count", k)


def recent_inquiries(
    spark: SparkSession,
    data_dir: str,
    k: int | None = 10,
    now: datetime = EXPORT_TIME,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return the latest inquiries within ``days`` on available listings, with user and address."""
    recent = read_recent_inquiries(spark, data_dir, now, days)
    users, listings = read_inquiry_parents(spark, data_dir)

    def join_shortlist() -> DataFrame:
        with_listings = build_shortlist(recent, NEWEST_FIRST).join(
            listings, "property_id"
        )
        return build_shortlist(with_listings, NEWEST_FIRST).join(users, "user_id")

    ranked = top_k_of_join(
        NEWEST_FIRST,
        k,
        [users, listings],
        lambda: join_users_and_listings(recent, users, listings),
        join_shortlist,
    )
    return ranked.select(
        "row_no", "inquiry_id", "username", "address", "message", "inquiry_at"
    )


def rank_favorites(spark: SparkSession, data_dir: str, k: int | None) -> DataFrame:
    """Build the favorites report, keeping all joined columns."""
    favorites = read_table(spark, data_dir, FAVORITES).drop("created_at")
    listings = read_table(spark, data_dir, LISTINGS).select(
        "property_id", "address", "price"
    )
    users = read_table(spark, data_dir, USERS).selectExpr(
        "user_id", "username", f"{collation_key('username')} AS name_key"
    )
    order_by = ["name_key", "favorite_id"]

    def join_shortlist() -> DataFrame:
        with_users = favorites.join(build_shortlist(users, ["name_key"]), "user_id")
        return build_shortlist(with_users, order_by).join(listings, "property_id")

    return top_k_of_join(
        order_by,
        k,
        [users, listings],
        lambda: join_users_and_listings(favorites, users, listings),
        join_shortlist,
    )


def build_recency_filter(now: datetime, days: int) -> Since:
    """Build a filter for inquiries at or after ``now`` minus ``days``, with no upper bound."""
    return Since("inquiry_at", now - timedelta(days=days))


def read_recent_inquiries(
    spark: SparkSession, data_dir: str, now: datetime, days: int
) -> DataFrame:
    """Read the report columns for inquiries matching ``build_recency_filter``."""
    return read_table(
        spark, data_dir, INQUIRIES, build_recency_filter(now, days)
    ).select(*INQUIRY_COLUMNS)


def read_inquiry_parents(
    spark: SparkSession, data_dir: str, listing_columns: Sequence[str] = ("address",)
) -> tuple[DataFrame, DataFrame]:
    """Read users and available listings, selecting the columns the inquiry reports need."""
    users = read_table(spark, data_dir, USERS).select("user_id", "username")
    listings = read_table(spark, data_dir, LISTINGS, AVAILABLE_FILTER)
    return users, listings.select("property_id", *listing_columns)


def join_users_and_listings(
    df: DataFrame, users: DataFrame, listings: DataFrame
) -> DataFrame:
    """Inner join favorites or inquiries to the given users and listings."""
    with_listings = lookup_join(df, listings, ["property_id"])
    return lookup_join(with_listings, users, ["user_id"], skewed_like=df)


def _rank_by_child_count(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    count_column: str,
    k: int | None,
) -> DataFrame:
    """Rank parents by child count, aggregating before the join to avoid skew from hot keys."""
    counts = aggregate_by(children, [join_key], f"count(*) AS {count_column}")
    order_by = [f"{count_column} DESC", join_key]
    ranked = top_k_of_join(
        order_by,
        k,
        [parents],
        whole=lambda: parents.join(counts, join_key, "left").fillna(0, count_column),
        beginning=lambda: parents.join(build_shortlist(counts, order_by), join_key),
    )
    return ranked.select("row_no", *parents.columns, count_column)
