"""Monthly trends: price index and signup cohort retention."""

from __future__ import annotations

import math
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gablework.functions.clock import (
    EXPORT_TIME,
    month_start_date,
    timestamp_literal,
    month_number,
)
from gablework.functions.text import collation_key
from gablework.operators.fixed_effects import fit_period_effects
from gablework.operators.frames import aggregate_by, union_all
from gablework.schema import FAVORITES, INQUIRIES, LISTINGS, USERS
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.store import Store, read_table

_USER_ID_COLUMNS = {LISTINGS: "owner_id", FAVORITES: "user_id", INQUIRIES: "user_id"}


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index of asking price per square foot, adjusted for market mix.

    Regress log price per square foot on market (normalized city and property type) and month fixed
    effects by least squares, using only positive prices and areas. The base month (index 100) is
    the one with the most listings, or the earliest on a tie. Months not connected to it through
    shared markets get a null index. Only month-level aggregates are collected to the driver.
    """
    priced_listings = read_table(spark, data_dir, LISTINGS).filter(
        "price > 0 AND sqft > 0"
    )
    market_months = aggregate_by(
        priced_listings.dropna(subset="listing_at"),
        [
            f"{collation_key('city')} AS city",
            "property_type",
            f"{month_number('listing_at')} AS month",
        ],
        "count(*) AS n",
        "sum(ln(double(price) / sqft)) AS total",
    )
    with scratch_scope(spark):
        market_months = materialize(market_months).selectExpr(
            "struct(city, property_type) AS group", "*"
        )
        months = aggregate_by(
            market_months,
            ["month"],
            "sum(n) AS listing_count",
            "count(*) AS market_count",
        )
        months = months.toArrow().sort_by("month")
        months = months.append_column(
            "period", pa.array(range(len(months)), pa.int32())
        )
        effects = []
        if listing_counts := months["listing_count"].to_pylist():
            market_periods = market_months.join(
                broadcast(spark.createDataFrame(months)), "month"
            )
            effects = fit_period_effects(
                market_periods,
                len(months),
                base=listing_counts.index(max(listing_counts)),
            )

    price_index = pa.array(
        [None if e is None else 100 * math.exp(e) for e in effects], pa.float64()
    )
    return spark.createDataFrame(
        months.append_column("price_index", price_index)
    ).selectExpr(
        f"{month_start_date('month')} AS month_start",
        "listing_count",
        "market_count",
        "price_index",
    )


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute monthly retention for each signup cohort up to ``now``.

    A user is active in a month if they create a listing, favorite or inquiry at or after signup,
    so checking the month's latest event is enough. Events are aggregated per user and month before
    the join to avoid skew from highly active users.
    """
    store = Store(spark, data_dir)
    current_month_expr = month_number(timestamp_literal(now))
    users = store.read(USERS).filter(f"created_at <= {timestamp_literal(now)}")
    users = users.selectExpr(
        "user_id", "created_at", f"{month_number('created_at')} AS cohort"
    )
    events = union_all(
        store.read(spec).selectExpr(f"{user_column} AS user_id", f"{spec.time} AS at")
        for spec, user_column in _USER_ID_COLUMNS.items()
    ).filter(f"at <= {timestamp_literal(now)}")
    latest_events = aggregate_by(
        events, ["user_id", f"{month_number('at')} AS month"], "max(at) AS at"
    )
    active_months = latest_events.join(users, "user_id").filter("at >= created_at")
    is_first_expr = "month = min(month) OVER (PARTITION BY user_id) AS is_first"
    active_counts = aggregate_by(
        active_months.selectExpr("cohort", "month", is_first_expr),
        ["cohort", "month"],
        "count(*) AS active_users",
        "count_if(is_first) AS first_time_users",
    )
    cohorts = aggregate_by(users, ["cohort"], "count(*) AS cohort_size")
    cohort_months = cohorts.selectExpr(
        "*", f"explode(sequence(cohort, {current_month_expr})) AS month"
    )
    retention = cohort_months.join(active_counts, ["cohort", "month"], "left").fillna(0)
    return retention.selectExpr(
        f"{month_start_date('cohort')} AS cohort_month",
        "month - cohort AS months_since",
        "cohort_size",
        "active_users",
        "first_time_users",
        "active_users / cohort_size AS retention_rate",
    )
