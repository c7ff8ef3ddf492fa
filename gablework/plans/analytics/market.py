"""Supply and price metrics by market: a normalized city (``city_key``) and a property type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.text import collation_key
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.medians import exact_medians
from gablework.operators.ranking import top_k_per_group
from gablework.schema import LISTINGS
from gablework.sources.division import Condition, OneOf
from gablework.sources.store import read_table

MARKET_KEYS = ("city_key", "property_type")
# Zero or negative prices and areas are placeholders, not real values.
IS_PRICED = "price > 0 AND sqft > 0"

_ACTIVE = OneOf("status", ("active",))
_GRAIN_KEYS = ("grain", *MARKET_KEYS)
_STACK_GRAINS_EXPR = (
    "stack(3, 'city_type', city_key, property_type, 'city', city_key, '*', 'all', '*', '*') "
    f"AS ({', '.join(_GRAIN_KEYS)})"
)


def read_listings_with_city_key(
    spark: SparkSession, data_dir: str, condition: Condition | None = None
) -> DataFrame:
    """Read listings, optionally filtered, and add the normalized city as ``city_key``."""
    listings = read_table(spark, data_dir, LISTINGS, condition)
    return listings.selectExpr("*", f"{collation_key('city')} AS city_key")


def cheapest_listings_per_city(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` cheapest active listings per market, breaking ties by lowest ID."""
    active_listings = read_listings_with_city_key(spark, data_dir, _ACTIVE)
    cheapest_listings = top_k_per_group(
        active_listings, MARKET_KEYS, ["price", "property_id"], k
    )
    return cheapest_listings.select(
        *MARKET_KEYS, "row_no", "property_id", "address", "price"
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing counts and exact median prices per market, per city and overall.

    Rolled-up dimensions are marked with ``*``.
    """
    listings = read_listings_with_city_key(spark, data_dir)
    grouped_listings = read_table(spark, data_dir, LISTINGS).groupBy(
        "city", "property_type", "status"
    )
    status_counts = grouped_listings.count().selectExpr(
        "*", f"{collation_key('city')} AS city_key"
    )

    measures_expr = "stack(2, false, double(price), true, double(price) / sqft) AS (per_sqft, amount)"
    amounts = listings.filter(IS_PRICED).selectExpr(*MARKET_KEYS, measures_expr)
    medians = exact_medians(
        amounts.selectExpr(_STACK_GRAINS_EXPR, "per_sqft", "amount"),
        [*_GRAIN_KEYS, "per_sqft"],
        "amount",
    )
    return aggregate_by(
        union_all(
            [status_counts.selectExpr(_STACK_GRAINS_EXPR, "status", "count"), medians]
        ),
        _GRAIN_KEYS,
        "sum(count) AS listing_count",
        "sum(IF(status = 'active', count, 0)) AS active_count",
        "sum(IF(status = 'sold', count, 0)) AS sold_count",
        "CAST(max(median) FILTER (WHERE NOT per_sqft) AS DECIMAL(12, 0)) AS median_price",
        "max(median) FILTER (WHERE per_sqft) AS median_price_per_sqft",
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 asking prices of active listings per market.

    Each quantile is an observed price, with a rank error of at most 0.1% of the market's size.
    """
    market_stats = aggregate_by(
        read_listings_with_city_key(spark, data_dir, _ACTIVE),
        MARKET_KEYS,
        "count(*) AS listing_count",
        "percentile_approx(bigint(price), array(0.1, 0.5, 0.9), 1000) AS prices",
    )
    quantile_columns = ("price_p10", "price_p50", "price_p90")
    quantile_exprs = [
        f"CAST(prices[{i}] AS DECIMAL(12, 0)) AS {name}"
        for i, name in enumerate(quantile_columns)
    ]
    return market_stats.selectExpr(*MARKET_KEYS, "listing_count", *quantile_exprs)
