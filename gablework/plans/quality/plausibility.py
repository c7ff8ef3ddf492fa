"""Plausibility checks for rows that satisfy every constraint but are logically inconsistent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import EXPORT_TIME, timestamp_literal, seconds_between
from gablework.functions.text import collation_key
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.ranking import first_per_group
from gablework.operators.sizing import materialize_for_stats
from gablework.operators.skew import lookup_join
from gablework.schema import FAVORITES, INQUIRIES, LISTINGS, USERS
from gablework.sources.store import Store

# For each event table: its spec and the expressions for user id, listing id and event time.
_EVENTS = (
    (LISTINGS, "owner_id", "bigint(NULL)", "listing_at"),
    (FAVORITES, "user_id", "property_id", "created_at"),
    (INQUIRIES, "user_id", "property_id", "inquiry_at"),
)


def check_plausibility(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Find events dated before their user or listing or after ``now``, and city/state mismatches.

    ``seconds_off`` is how far a timestamp falls outside its valid range. A listing is a mismatch if
    its state differs from the most common state among listings in its city.
    """
    store = Store(spark, data_dir)
    return union_all(
        [
            _find_impossible_dates(store, now),
            _find_location_mismatches(store.read(LISTINGS)),
        ]
    )


def _find_impossible_dates(store: Store, now: datetime) -> DataFrame:
    events = union_all(
        store.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key} AS row_id",
            f"{user_expr} AS user_id",
            f"{listing_expr} AS property_id",
            f"{time_expr} AS event_at",
        )
        for spec, user_expr, listing_expr, time_expr in _EVENTS
    )
    users = store.read(USERS).select("user_id", "created_at")
    listings = store.read(LISTINGS).select("property_id", "listing_at")
    enriched = lookup_join(events, users, ["user_id"], "left")
    enriched = lookup_join(
        enriched, listings, ["property_id"], "left", skewed_like=events
    )
    intervals = {
        "before_user": ("event_at", "created_at"),
        "before_listing": ("event_at", "listing_at"),
        "after_now": (timestamp_literal(now), "event_at"),
    }
    finding_exprs = [
        f"struct('{finding}' AS finding, {seconds_between(*interval)} AS seconds_off)"
        for finding, interval in intervals.items()
    ]
    results = enriched.selectExpr(
        "table_name", "row_id", f"inline(array({', '.join(finding_exprs)}))"
    )
    return results.filter("seconds_off > 0")


def _find_location_mismatches(listings: DataFrame) -> DataFrame:
    """Check each distinct city/state pair once, then join the mismatches back to the listings."""
    location_counts = listings.groupBy("city", "state").count()
    location_counts = materialize_for_stats(
        location_counts.selectExpr(
            "*",
            f"{collation_key('city')} AS city_key",
            f"{collation_key('state')} AS state_key",
        )
    )
    state_counts = aggregate_by(
        location_counts, ["city_key", "state_key AS usual_state"], "sum(count) AS votes"
    )
    most_common_states = first_per_group(
        state_counts, ["city_key"], ["votes DESC", "usual_state"]
    )
    mismatched_pairs = lookup_join(
        location_counts, most_common_states, ["city_key"]
    ).filter("state_key <> usual_state")
    locations = listings.select("property_id", "city", "state")
    mismatched_listings = lookup_join(
        locations,
        materialize_for_stats(mismatched_pairs.select("city", "state")),
        ["city", "state"],
    )
    return mismatched_listings.selectExpr(
        f"'{LISTINGS.name}' AS table_name",
        "property_id AS row_id",
        "'state_mismatch' AS finding",
    )
