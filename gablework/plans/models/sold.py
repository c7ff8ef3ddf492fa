"""Predict the probability that a listing has sold, to flag open listings that are likely stale."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from gablework.operators.frames import aggregate_by
from gablework.plans.analytics.market import IS_PRICED, read_listings_with_city_key
from gablework.plans.models.linear import (
    IS_HELD_OUT,
    TYPE_FLAGS,
    LinearScore,
    compute_inlier_ranges,
)
from gablework.plans.models.price import LISTING_DAY, PriceModel
from gablework.session import run_concurrently
from gablework.sources.table import resolve_output_folder, publish

log = logging.getLogger(__name__)

_IS_SOLD = "status = 'sold'"
# Log ratio of asking to estimated price; 0 when off by a factor of e or more (likely placeholder).
_MARKUP = "IF(abs(ln(price / estimated_price)) < 1, ln(price / estimated_price), 0D)"


@dataclass(frozen=True)
class SaleModel:
    """A logistic regression on listing age, property type and markup over the estimated price."""

    prices: PriceModel
    log_odds: LinearScore

    @classmethod
    def fit(cls, listings: DataFrame) -> SaleModel:
        """Fit the model on priced listings with a non-null status and a ``city_key`` column."""
        price_model, (day_range,) = run_concurrently(
            listings.sparkSession,
            lambda: PriceModel.fit(listings),
            lambda: compute_inlier_ranges(listings, [LISTING_DAY]),
        )
        regression = LogisticRegression(
            family="binomial", regParam=1e-4, tol=1e-4, maxIter=50
        )
        features = [day_range.offset, _MARKUP, *TYPE_FLAGS]
        estimates = price_model.estimate(listings)
        return cls(
            price_model, LinearScore.fit(regression, estimates, features, _IS_SOLD)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SaleModel:
        price_model = PriceModel.load(spark, f"{path}/prices")
        return cls(price_model, LinearScore.load(spark, f"{path}/odds"))

    def save(self, path: str) -> None:
        self.prices.save(f"{path}/prices")
        self.log_odds.save(self.prices.city_levels.sparkSession, f"{path}/odds")

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``sold_probability``."""
        probability = f"1 / (1 + exp(-{self.log_odds.expression})) AS sold_probability"
        return self.prices.estimate(listings).selectExpr(*listings.columns, probability)


def predict_listing_sold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sale model on 80% of the listings and score the 20% holdout.

    ``output``/model can be loaded with ``SaleModel.load``. ``output``/quality reports ROC AUC for
    the model and for an age-only baseline.
    """
    output = resolve_output_folder(spark, output, "sale-model")
    labeled = read_listings_with_city_key(spark, data_dir).filter(
        f"status IS NOT NULL AND {IS_PRICED}"
    )
    model = SaleModel.fit(labeled.filter(f"NOT {IS_HELD_OUT}"))
    predictions = model.predict(labeled.filter(IS_HELD_OUT)).selectExpr(
        "*", f"{_IS_SOLD} AS sold"
    )
    _, metrics = run_concurrently(
        spark,
        lambda: model.save(f"{output}/model"),
        lambda: publish(_compute_auc(predictions), f"{output}/quality").collect(),
    )
    log.info("Sale model, area under the ROC curve: %s", dict(metrics))
    return predictions.select("property_id", "sold", "sold_probability")


def _compute_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and the age-only baseline from histograms of their scores."""
    scores = f"'model', floor(sold_probability * 10000), 'age_alone', -{LISTING_DAY}"
    bins = aggregate_by(
        predictions.selectExpr("sold", f"stack(2, {scores}) AS (scorer, score)"),
        ["scorer", "score"],
        "double(count_if(sold)) AS sold",
        "double(count_if(NOT sold)) AS unsold",
    )
    negatives_below = (
        "sum(unsold) OVER (PARTITION BY scorer ORDER BY score) - unsold / 2 AS beaten"
    )
    auc_expr = (
        "try_divide(sum(sold * beaten), sum(sold) * sum(unsold)) AS area_under_roc"
    )
    return aggregate_by(bins.selectExpr("*", negatives_below), ["scorer"], auc_expr)
