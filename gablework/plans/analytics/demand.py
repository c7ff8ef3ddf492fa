"""Listing demand analytics: inquiry volume, favorite-to-inquiry conversion and popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import SECONDS_PER_DAY, seconds_between
from gablework.functions.sketches import distinct_sketch
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.propagation import bipartite_page_rank
from gablework.operators.skew import lookup_join
from gablework.plans.analytics.market import MARKET_KEYS, read_listings_with_city_key
from gablework.schema import FAVORITES, INQUIRIES
from gablework.sources.store import Store, read_table

USER_LISTING_KEYS = ("user_id", "property_id")
CONVERSION_DAYS = 7
_TRAILING_DAYS = 30


def inquiries_trailing_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day inquiry and exact distinct user counts per city and day.

    To avoid exploding each inquiry into 30 windows, emit +1 on each day a user inquires and -1 on
    their next inquiry day or 30 days later, whichever comes first. The rolling sums then only need
    one row per day.
    """
    user_days = aggregate_by(
        _read_inquiries_with_city(spark, data_dir),
        ["city_key", "user_id", "day"],
        "count(*) AS asked",
    )
    next_day_expr = "lead(day) OVER (PARTITION BY city_key, user_id ORDER BY day)"
    intervals = user_days.selectExpr(
        "*", f"least({next_day_expr}, day + {_TRAILING_DAYS}) AS leaves"
    )
    deltas = intervals.selectExpr(
        "city_key", "stack(2, day, asked, 1, leaves, 0L, -1) AS (day, asked, change)"
    )
    daily_deltas = aggregate_by(
        deltas, ["city_key", "day"], "sum(asked) AS asked", "sum(change) AS change"
    )

    city_window = "PARTITION BY city_key ORDER BY day"
    running_totals = daily_deltas.selectExpr(
        "*",
        f"sum(change) OVER ({city_window}) AS inquirers_30d",
        f"lead(day) OVER ({city_window}) - 1 AS holds_until",
        "max(IF(asked > 0, day, NULL)) OVER (PARTITION BY city_key) AS last_day",
    )
    date_spine = running_totals.filter("day <= last_day").selectExpr(
        "*",
        "explode(sequence(0, datediff(least(holds_until, last_day), day))) AS later",
    )
    daily_count_expr = "IF(later = 0, asked, 0)"
    return date_spine.selectExpr(
        "city_key",
        "day + later AS inquiry_day",
        f"{daily_count_expr} AS inquiry_count",
        f"sum({daily_count_expr}) OVER ({city_window}, later ROWS {_TRAILING_DAYS - 1} PRECEDING) AS inquiries_30d",
        "inquirers_30d",
    )


def approx_inquirers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct inquiring users per city, by month and overall.

    The overall estimate merges the monthly HyperLogLog sketches, so inquiries are scanned once.
    """
    monthly_sketches = aggregate_by(
        _read_inquiries_with_city(spark, data_dir),
        ["city_key", "trunc(day, 'MONTH') AS month"],
        "count(*) AS asked",
        f"{distinct_sketch('user_id')} AS sketch",
    )
    period_sketches = monthly_sketches.selectExpr(
        "*", "explode(array(left(string(month), 7), 'all')) AS period"
    )
    return aggregate_by(
        period_sketches,
        ["city_key", "period"],
        "sum(asked) AS inquiry_count",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS inquirer_estimate",
    )


def favorite_to_inquiry_conversion(
    spark: SparkSession, data_dir: str, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compute the favorite-to-inquiry conversion rate and mean time to convert per market.

    Only a user's first favorite of a listing counts. It converts if the user inquires about that
    listing within the next ``days`` days.
    """
    store = Store(spark, data_dir)
    first_favorites = aggregate_by(
        store.read(FAVORITES), USER_LISTING_KEYS, "min(created_at) AS saved_at"
    )
    matched_inquiries = lookup_join(
        store.read(INQUIRIES).select("inquiry_id", *USER_LISTING_KEYS, "inquiry_at"),
        first_favorites,
        USER_LISTING_KEYS,
    )
    delays = matched_inquiries.selectExpr(
        *USER_LISTING_KEYS, f"{seconds_between('saved_at', 'inquiry_at')} AS delay"
    )
    delays_in_window = delays.filter(f"delay BETWEEN 0 AND {days * SECONDS_PER_DAY}")
    conversions = aggregate_by(
        delays_in_window, USER_LISTING_KEYS, "min(delay) AS delay"
    )
    listing_stats = aggregate_by(
        union_all([first_favorites, conversions]),
        ["property_id"],
        "count(saved_at) AS saves",
        "count(delay) AS conversions",
        "sum(double(delay)) AS delays",
    )
    return aggregate_by(
        listing_stats.join(read_listings_with_city_key(spark, data_dir), "property_id"),
        MARKET_KEYS,
        "sum(saves) AS save_count",
        "sum(conversions) AS converted_count",
        "sum(conversions) / sum(saves) AS conversion_rate",
        "try_divide(sum(delays), sum(conversions)) AS mean_delay_seconds",
    )


def listing_popularity_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score listings with PageRank on the user-listing graph of favorites and inquiries.

    A user's weight is split across their listings, so highly active users add little to each one.
    """
    store = Store(spark, data_dir)
    interactions = union_all(
        store.read(spec).select(*USER_LISTING_KEYS) for spec in (FAVORITES, INQUIRIES)
    )
    edges = filter_valid_pairs(interactions.distinct(), store, skewed_like=interactions)
    scores = bipartite_page_rank(edges, "property_id", "user_id", iterations, damping)
    return scores.withColumnRenamed("degree", "user_count")


def filter_valid_pairs(
    pairs: DataFrame, store: Store, skewed_like: DataFrame
) -> DataFrame:
    """Return the rows whose ``user_id`` and ``property_id`` both exist in the store."""
    for spec, parent_ids in store.parent_ids(FAVORITES.foreign_keys).items():
        pairs = parent_ids.keep(pairs, spec.key, skewed_like)
    return pairs


def _read_inquiries_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    inquiries = read_table(spark, data_dir, INQUIRIES).select(
        "inquiry_id", *USER_LISTING_KEYS, "inquiry_at"
    )
    city_lookup = read_listings_with_city_key(spark, data_dir).select(
        "property_id", "city_key"
    )
    inquiries_with_city = lookup_join(inquiries, city_lookup, ["property_id"])
    return inquiries_with_city.selectExpr(
        "city_key", "user_id", "CAST(inquiry_at AS DATE) AS day"
    )
