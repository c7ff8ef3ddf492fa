"""Cluster listings into market segments by price, floor area and room counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from gablework.functions.draws import DEFAULT_SEED
from gablework.operators.frames import alias_expressions, aggregate_by
from gablework.plans.analytics.market import IS_PRICED
from gablework.schema import LISTINGS
from gablework.sources.store import read_table
from gablework.sources.table import resolve_output_folder, publish

_FEATURE_EXPRS = {
    "log_price": "ln(price)",
    "log_sqft": "ln(sqft)",
    "log_bedrooms": "ln(bedrooms + 1D)",
    "log_bathrooms": "ln(bathrooms + 1D)",
}


def segment_listings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each priced listing to a segment using k-means on standardized log features.

    Each segment's size and centroid, in both standardized and log scale, are written to ``output``.
    """
    listings = read_table(spark, data_dir, LISTINGS)
    valid_listings = listings.filter(
        f"{IS_PRICED} AND bedrooms >= 0 AND bathrooms >= 0"
    )
    log_features = valid_listings.selectExpr(
        "property_id", *alias_expressions(_FEATURE_EXPRS)
    )
    stats = log_features.selectExpr(
        *[f"array(avg({c}), stddev_pop({c}))" for c in _FEATURE_EXPRS]
    ).collect()[0]
    if stats[0][0] is None:
        raise ValueError("There are no listings to learn from.")
    scaled_exprs = {
        f"scaled_{feature}": (
            f"({feature} - {mean}D) / {stddev}D" if stddev > 1e-12 else "0D"
        )
        for feature, (mean, stddev) in zip(_FEATURE_EXPRS, stats)
    }
    features_df = log_features.selectExpr("*", *alias_expressions(scaled_exprs))
    features_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_exprs))
    )

    k_means = KMeans(
        k=segments, seed=seed, tol=0.02, maxIter=100, predictionCol="segment"
    )
    assignments = k_means.fit(features_df).transform(features_df)
    mean_exprs = [
        f"avg({feature}) AS {feature}" for feature in (*scaled_exprs, *_FEATURE_EXPRS)
    ]
    centroids = aggregate_by(
        assignments, ["segment"], "count(*) AS listing_count", *mean_exprs
    )
    publish(centroids, resolve_output_folder(spark, output, "segments"))
    return assignments.select("property_id", "segment")
