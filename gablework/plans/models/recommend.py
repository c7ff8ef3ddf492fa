"""Recommend listings to users based on their own and other users' favorites."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.text import literals
from gablework.operators.co_occurrence import top_co_occurring_items
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.numbering import add_group_row_number
from gablework.operators.ranking import top_k, top_k_per_group
from gablework.operators.sizing import fits_broadcast, materialize_for_stats
from gablework.operators.skew import lookup_join, repeat_rows
from gablework.plans.analytics.demand import USER_LISTING_KEYS, filter_valid_pairs
from gablework.plans.analytics.market import MARKET_KEYS, read_listings_with_city_key
from gablework.schema import FAVORITES
from gablework.session import run_concurrently
from gablework.sources.scratch import materialize, scratch_scope
from gablework.sources.store import Store
from gablework.sources.table import resolve_output_folder, publish

log = logging.getLogger(__name__)

_POPULARITY_ORDER = ("savers DESC", "property_id")
# Pseudo-counts added to a listing's or market's saves to down-weight scores with low support.
_LISTING_PRIOR, _MARKET_PRIOR = 5, 20


def recommend_listings(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend ``k`` listings to every user with a saved listing, and evaluate the results.

    The latest save is held out for each user with more than one. Results are written to
    ``output``/recommendations. ``output``/quality reports holdout hits for the recommender and for
    a popularity baseline.
    """
    output = resolve_output_folder(spark, output, "recommendations")
    listings = read_listings_with_city_key(spark, data_dir).select(
        "property_id", *MARKET_KEYS
    )
    with scratch_scope(spark):
        saves = materialize(_read_favorites_with_holdout(Store(spark, data_dir)))
        recommendations, baseline = recommend(
            saves.filter("NOT held_out").select(*USER_LISTING_KEYS), listings, k
        )
        recommendations = publish(recommendations, f"{output}/recommendations")
        metrics = _evaluate_recommendations(
            saves.filter("held_out"), recommendations, baseline
        )
        log.info(
            "Recommendations: %s",
            publish(metrics, f"{output}/quality").first().asDict(),
        )
    return recommendations


def recommend(
    saves: DataFrame, listings: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return each user's top ``k`` unsaved listings by score and, as a baseline, by popularity.

    A listing's score sums three estimates of the probability that the user saves it next: its share
    of saves in each of the user's markets, its co-occurrence rate with the user's saved listings,
    and its share of all saves.
    """
    spark = saves.sparkSession
    save_counts = aggregate_by(saves, ["property_id"], "count(*) AS savers")
    listings, users = run_concurrently(
        spark,
        lambda: materialize(
            listings.join(save_counts, "property_id", "left").fillna(0, "savers")
        ),
        lambda: materialize(aggregate_by(saves, ["user_id"], "count(*) AS saved")),
    )
    popular, *personalized = run_concurrently(
        spark,
        lambda: materialize(_get_popular_unsaved_listings(saves, users, listings, k)),
        lambda: _get_market_candidates(saves, listings, k),
        lambda: _get_collaborative_candidates(saves, listings, k),
    )
    scores = aggregate_by(
        union_all(
            [
                popular,
                *personalized,
                saves.selectExpr(*USER_LISTING_KEYS, "true AS is_saved"),
            ]
        ),
        USER_LISTING_KEYS,
        "sum(votes) AS votes",
        "count(is_saved) = 0 AS is_new",
    )
    top_per_user = top_k_per_group(
        scores.filter("is_new"), ["user_id"], ["votes DESC", "property_id"], k
    )
    return top_per_user.select("user_id", "row_no", "property_id"), popular.select(
        *USER_LISTING_KEYS
    )


def _fixed_point_expr(score_expr: str) -> str:
    """Return SQL for a fixed-point score (scaled by 1e9), so that sums are order-independent."""
    return f"bigint(1E9 * {score_expr}) AS votes"


def _get_market_candidates(saves: DataFrame, listings: DataFrame, k: int) -> DataFrame:
    """Return the top ``n + k`` listings of each market in which a user saved ``n > 0`` listings."""
    market_saves = lookup_join(
        saves, listings.select("property_id", *MARKET_KEYS), ["property_id"]
    )
    user_markets = materialize(
        aggregate_by(market_saves, ["user_id", *MARKET_KEYS], "count(*) AS saved")
    )
    totals = materialize_for_stats(
        aggregate_by(listings, MARKET_KEYS, "sum(savers) AS total")
    )
    ranked = lookup_join(
        add_group_row_number(listings, MARKET_KEYS, _POPULARITY_ORDER, "place"),
        totals,
        MARKET_KEYS,
    )
    candidate_ranks = repeat_rows(user_markets, f"saved + {k}", "place")
    # Spark's size estimate ignores the row explosion, so hint to avoid broadcasting the wrong side.
    ranked = materialize_for_stats(ranked)
    ranked = ranked.hint("broadcast" if fits_broadcast(ranked) else "merge")
    candidates = lookup_join(candidate_ranks, ranked, [*MARKET_KEYS, "place"])
    return candidates.selectExpr(
        *USER_LISTING_KEYS,
        _fixed_point_expr(f"saved * savers / (total + {_MARKET_PRIOR})"),
    )


def _get_collaborative_candidates(
    saves: DataFrame, listings: DataFrame, k: int
) -> DataFrame:
    neighbors = top_co_occurring_items(
        saves.selectExpr("user_id AS basket", "property_id AS item"), k
    )
    neighbors = neighbors.withColumnRenamed("item", "property_id").join(
        listings, "property_id"
    )
    neighbors = neighbors.selectExpr(
        "property_id",
        "other",
        _fixed_point_expr(f"shared / (savers + {_LISTING_PRIOR})"),
    )
    candidates = lookup_join(saves, materialize_for_stats(neighbors), ["property_id"])
    return candidates.selectExpr("user_id", "other AS property_id", "votes")


def _get_popular_unsaved_listings(
    saves: DataFrame, users: DataFrame, listings: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most popular listings that each user hasn't saved.

    The global top ``2 * k`` is enough unless a user saved more than half of them. For those users,
    candidates extend down the full ranking to their save count plus ``k``.
    """
    total_saves = max(saves.count(), 1)
    top_rows = (
        top_k(listings, _POPULARITY_ORDER, 2 * k)
        .select("property_id", "savers")
        .collect()
    )
    structs = ", ".join(f"struct({literals(row)})" for row in top_rows)
    inline_expr = f"inline(CAST(array({structs}) AS ARRAY<STRUCT<property_id BIGINT, savers BIGINT>>))"
    candidates = users.selectExpr("*", inline_expr)

    top_saves = saves.filter(
        f"property_id IN ({literals([None, *(row.property_id for row in top_rows)])})"
    )
    heavy_users = users.join(
        top_saves.groupBy("user_id").count().filter(f"count > {k}"), "user_id", "semi"
    )
    if not heavy_users.isEmpty():
        ranking = top_k(
            listings.select("property_id", "savers"), _POPULARITY_ORDER, None
        )
        extra_ranks = repeat_rows(heavy_users, f"saved + {k}", "row_no").filter(
            f"row_no > {2 * k}"
        )
        candidates = candidates.unionByName(
            lookup_join(extra_ranks, ranking, ["row_no"]).drop("row_no")
        )

    unsaved = candidates.join(saves, list(USER_LISTING_KEYS), "left_anti")
    top_per_user = top_k_per_group(unsaved, ["user_id"], _POPULARITY_ORDER, k)
    return top_per_user.selectExpr(
        *USER_LISTING_KEYS, _fixed_point_expr(f"saved * savers / {total_saves}")
    )


def _read_favorites_with_holdout(store: Store) -> DataFrame:
    favorites = store.read(FAVORITES)
    first_saves = aggregate_by(
        favorites, USER_LISTING_KEYS, "min(created_at) AS saved_at"
    )
    saves = materialize(filter_valid_pairs(first_saves, store, skewed_like=favorites))
    latest_saves = aggregate_by(
        saves,
        ["user_id"],
        "max(struct(saved_at, property_id)).property_id AS property_id",
        "count(*) > 1 AS held_out",
    )
    return (
        saves.join(latest_saves, list(USER_LISTING_KEYS), "left")
        .select(*USER_LISTING_KEYS, "held_out")
        .fillna(False)
    )


def _evaluate_recommendations(
    held_out: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Count holdout hits for the recommendations and the baseline.

    Neither is broadcast: they compress so well that small files can hold millions of rows.
    """
    joined = held_out
    for hit_column, predictions in (
        ("hit", recommendations),
        ("baseline_hit", baseline),
    ):
        flagged = predictions.selectExpr(
            *USER_LISTING_KEYS, f"true AS {hit_column}"
        ).hint("merge")
        joined = joined.join(flagged, list(USER_LISTING_KEYS), "left")
    return joined.selectExpr(
        "count(*) AS held_out_saves",
        "count(hit) AS hits",
        "count(baseline_hit) AS baseline_hits",
    )
