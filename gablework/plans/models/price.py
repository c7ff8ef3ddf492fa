"""Estimate asking prices from location, property type, size and listing date."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from gablework.operators.frames import aggregate_by
from gablework.operators.sizing import materialize_for_stats
from gablework.operators.skew import lookup_join
from gablework.plans.analytics.market import IS_PRICED, read_listings_with_city_key
from gablework.plans.models.linear import (
    IS_HELD_OUT,
    TYPE_FLAGS,
    LinearScore,
    compute_inlier_ranges,
)
from gablework.schema import MAX_PRICE
from gablework.session import run_concurrently
from gablework.sources.scratch import materialize
from gablework.sources.table import Table, resolve_output_folder, publish

log = logging.getLogger(__name__)

LOG_PRICE = "ln(bigint(price))"
LISTING_DAY = "bigint(unix_date(CAST(listing_at AS DATE)))"
# Pseudo-count of listings that shrinks each city effect toward zero.
_PRIOR_LISTINGS = 0.25
# The log-price residual above which Huber loss is linear rather than quadratic, and the number of
# iteratively reweighted least squares (IRLS) passes used to minimize it.
_HUBER_ERROR, _REWEIGHTINGS = 0.5, 3


@dataclass(frozen=True)
class PriceModel:
    """Model log price as a linear function of property features plus a per-city effect.

    No listings are dropped from training. The regression minimizes Huber loss and city effects are
    median residuals, so both are robust to placeholder prices. City effects are joined from a
    lookup table, so the model scales to any number of cities.
    """

    home: LinearScore
    city_levels: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame) -> PriceModel:
        """Fit the model on priced listings with a ``city_key`` column."""
        numeric_exprs = [LOG_PRICE, "ln(sqft)", "bedrooms", "bathrooms", LISTING_DAY]
        price_range, *feature_ranges = compute_inlier_ranges(listings, numeric_exprs)
        features = [
            *(feature_range.offset for feature_range in feature_ranges),
            *TYPE_FLAGS,
        ]
        regression = LinearRegression(solver="normal", regParam=1e-4)
        home_score = LinearScore({"1": price_range.median})
        for _ in range(_REWEIGHTINGS):
            weight = f"1 / greatest(1D, abs({LOG_PRICE} - {home_score.expression}) / {_HUBER_ERROR}D)"
            home_score = LinearScore.fit(
                regression, listings, features, LOG_PRICE, weight
            )
        residuals = listings.selectExpr(
            "city_key", f"{LOG_PRICE} - {home_score.expression} AS residual"
        )
        shrinkage = f"count(*) / (count(*) + {_PRIOR_LISTINGS}D)"
        city_effect = (
            f"percentile_approx(residual, 0.5, 1000) * {shrinkage} AS city_level"
        )
        return cls(
            home_score, materialize(aggregate_by(residuals, ["city_key"], city_effect))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        return cls(
            LinearScore.load(spark, f"{path}/home"),
            Table(spark, f"{path}/cities").read(),
        )

    def save(self, path: str) -> None:
        self.home.save(self.city_levels.sparkSession, f"{path}/home")
        publish(self.city_levels, f"{path}/cities")

    def estimate(self, listings: DataFrame) -> DataFrame:
        """Add ``estimated_price``. Unseen cities and null features fall back to baseline values."""
        log_price = f"{self.home.expression} + coalesce(city_level, 0)"
        clamped_price = f"exp(greatest(0D, least({log_price}, {math.log(MAX_PRICE)}D)))"
        joined = lookup_join(listings, self.city_levels, ["city_key"], "left")
        return joined.selectExpr(
            *listings.columns, f"{clamped_price} AS estimated_price"
        )


def estimate_listing_price(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a price model on 80% of the listings and return estimates for the 20% holdout.

    ``output``/model can be loaded with ``PriceModel.load``. ``output``/quality compares the median
    absolute log error with that of a baseline predicting each property type's median price.
    """
    output = resolve_output_folder(spark, output, "price-model")
    priced_listings = read_listings_with_city_key(spark, data_dir).filter(IS_PRICED)
    train_df = priced_listings.filter(f"NOT {IS_HELD_OUT}")
    model = PriceModel.fit(train_df)
    estimates = model.estimate(priced_listings.filter(IS_HELD_OUT))
    _, metrics = run_concurrently(
        spark,
        lambda: model.save(f"{output}/model"),
        lambda: publish(
            _evaluate_estimates(estimates, train_df), f"{output}/quality"
        ).first(),
    )
    log.info("Price model: %s", metrics.asDict())
    return estimates.select("property_id", "price", "estimated_price")


def _evaluate_estimates(estimates: DataFrame, train_df: DataFrame) -> DataFrame:
    median_expr = "percentile_approx(double(price), 0.5) AS guess"
    baseline = aggregate_by(train_df, ["property_type"], median_expr)
    return lookup_join(
        estimates, materialize_for_stats(baseline), ["property_type"], "left"
    ).selectExpr(
        "count(*) AS held_out_rows",
        "percentile_approx(abs(ln(estimated_price / price)), 0.5) AS median_error",
        "percentile_approx(abs(ln(guess / price)), 0.5) AS baseline_median_error",
    )
