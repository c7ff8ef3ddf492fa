"""Listing similarity: duplicate detection, favorite co-occurrence and comparable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.text import collation_key
from gablework.operators.co_occurrence import top_co_occurring_items
from gablework.operators.frames import aggregate_by
from gablework.operators.nearest import nearest_neighbor_join
from gablework.operators.numbering import add_group_row_number
from gablework.operators.sizing import materialize_for_stats
from gablework.operators.skew import lookup_join
from gablework.plans.analytics.demand import USER_LISTING_KEYS, filter_valid_pairs
from gablework.plans.analytics.market import (
    IS_PRICED,
    MARKET_KEYS,
    read_listings_with_city_key,
)
from gablework.schema import FAVORITES
from gablework.sources.scratch import materialize
from gablework.sources.store import Store


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes listed more than once and report price and owner changes between listings.

    A home is identified by its market and normalized address. Only duplicate listings are sorted.
    """
    home_keys = [*MARKET_KEYS, "address_key"]
    detail_columns = ["property_id", "owner_id", "price", "listing_at"]
    listings = read_listings_with_city_key(spark, data_dir).selectExpr(
        *detail_columns, *MARKET_KEYS, f"{collation_key('address')} AS address_key"
    )
    homes = aggregate_by(
        listings, home_keys, "min(property_id) AS home_id", "count(*) AS post_count"
    )
    duplicates = materialize(
        lookup_join(
            listings, materialize_for_stats(homes.filter("post_count > 1")), home_keys
        ).drop(*home_keys)
    )
    ranked_listings = add_group_row_number(
        duplicates, ["home_id"], ["listing_at", "property_id"], "post_no"
    )

    first_listings = ranked_listings.filter("post_no = 1").selectExpr(
        "home_id", "property_id AS first_property_id"
    )
    previous_listings = ranked_listings.selectExpr(
        "home_id",
        "post_no + 1 AS post_no",
        "price AS old_price",
        "owner_id AS old_owner_id",
    )
    listing_history = ranked_listings.join(
        previous_listings, ["home_id", "post_no"], "left"
    )
    return lookup_join(
        listing_history, first_listings, ["home_id"], skewed_like=duplicates
    ).selectExpr(
        "property_id",
        "first_property_id",
        "post_no",
        "post_count",
        "bigint(price - old_price) AS price_change",
        "owner_id = old_owner_id AS same_owner",
    )


def listings_saved_together(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each listing's top ``k`` co-favorited listings with at least two users in common."""
    store = Store(spark, data_dir)
    favorites = store.read(FAVORITES).select(*USER_LISTING_KEYS)
    valid_favorites = filter_valid_pairs(
        favorites.distinct(), store, skewed_like=favorites
    )
    co_occurrences = top_co_occurring_items(
        valid_favorites.selectExpr("user_id AS basket", "property_id AS item"), k
    )
    return co_occurrences.selectExpr(
        "item AS property_id",
        "row_no",
        "other AS other_property_id",
        "shared AS shared_users",
    )


def comparable_listings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` sold listings closest in square footage to each active listing.

    Comparables must have the same market and bedroom count.
    """
    join_keys = [*MARKET_KEYS, "bedrooms"]
    priced_listings = read_listings_with_city_key(spark, data_dir).filter(IS_PRICED)
    active_listings = priced_listings.filter("status = 'active'").select(
        "property_id", *join_keys, "sqft"
    )
    sold_listings = priced_listings.filter("status = 'sold'").selectExpr(
        *join_keys, "sqft", "property_id AS comparable_id", "price AS comparable_price"
    )
    return nearest_neighbor_join(
        active_listings, sold_listings, join_keys, "sqft", "comparable_id", k
    ).selectExpr(
        "property_id",
        "row_no",
        "comparable_id",
        "distance AS sqft_difference",
        "comparable_price",
    )
