"""Models outperform their baselines on held-out data and can be saved and reloaded."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from gablework.plans.analytics.market import (
    IS_PRICED,
    MARKET_KEYS,
    read_listings_with_city_key,
)
from gablework.plans.models.linear import LinearScore
from gablework.plans.models.price import PriceModel, estimate_listing_price
from gablework.plans.models.recommend import (
    _evaluate_recommendations,
    recommend,
    recommend_listings,
)
from gablework.plans.models.sold import SaleModel, predict_listing_sold
from gablework.schema import FAVORITES
from gablework.sources.scratch import materialize
from gablework.sources.store import read_table
from tests.support import (
    NOW,
    make_favorite,
    make_listing,
    collect_plan_nodes,
    read_published_rows,
    collect_tuples,
    make_user,
    write_tables,
)


@pytest.fixture(scope="module")
def priced(tables) -> pd.DataFrame:
    listings = pd.DataFrame(tables["listings"]).astype({"price": float})
    return (
        listings[(listings.price > 0) & (listings.sqft > 0)]
        .set_index("property_id")
        .sort_index()
    )


def index_by_listing(job_run) -> pd.DataFrame:
    return job_run.result.to_pandas().set_index("property_id").sort_index()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.runs("estimate_listing_price")
def test_price_model_beats_property_type_median_baseline(spark, run, priced):
    job_run = run("estimate_listing_price")
    is_held_out = priced.index % 5 == 0
    predictions = index_by_listing(job_run)
    held_out = priced[is_held_out]
    assert list(predictions.index) == list(held_out.index)
    medians = priced[~is_held_out].groupby("property_type").price.median()
    baseline_prices = held_out.property_type.map(medians)
    model_error = np.log(predictions.estimated_price / held_out.price).abs().median()
    baseline_error = np.log(baseline_prices / held_out.price).abs().median()
    assert model_error <= 0.4 * baseline_error
    (metrics,) = read_published_rows(spark, f"{job_run.output}/quality")
    assert list(metrics.values()) == pytest.approx(
        [len(held_out), model_error, baseline_error], rel=0.02
    )


@pytest.mark.runs("estimate_listing_price")
def test_held_out_prices_do_not_leak_into_estimates(spark, run, tables, tmp_path):
    perturbed_rows = [
        row | {"price": 7} if row["property_id"] % 5 == 0 and row["price"] > 0 else row
        for row in tables["listings"]
    ]
    rerun_df = estimate_listing_price(
        spark, write_tables(tmp_path, listings=perturbed_rows)
    )
    expected = index_by_listing(run("estimate_listing_price")).estimated_price.to_dict()
    assert dict(
        collect_tuples(rerun_df, "property_id", "estimated_price")
    ) == pytest.approx(expected)


@pytest.mark.runs("estimate_listing_price")
def test_saved_price_model_handles_unseen_cities_and_nulls(spark, run, tmp_path):
    null_features = dict.fromkeys(
        ["city", "sqft", "bedrooms", "listing_at", "property_type"]
    )
    root = write_tables(
        tmp_path,
        listings=[make_listing(1, city="Atlantis"), make_listing(2, **null_features)],
    )
    model = PriceModel.load(spark, f"{run('estimate_listing_price').output}/model")
    estimates = collect_tuples(
        model.estimate(read_listings_with_city_key(spark, root)), "estimated_price"
    )
    assert len(estimates) == 2 and all(
        10_000 < price < 1_000_000 for (price,) in estimates
    )


@pytest.mark.runs("predict_listing_sold")
def test_sale_model_beats_listing_age_baseline(spark, run, priced, marketplace):
    job_run = run("predict_listing_sold")
    predictions = index_by_listing(job_run)
    held_out = priced[(priced.index % 5 == 0) & priced.status.notna()]
    is_sold = held_out.status == "sold"
    assert (
        predictions.sold.equals(is_sold)
        and predictions.sold_probability.between(0, 1).all()
    )
    assert abs(predictions.sold_probability.mean() - is_sold.mean()) < 0.05
    auc_scores = {
        "model": area_under_roc(predictions.sold_probability, is_sold),
        "age_alone": 1 - area_under_roc(held_out.listing_at, is_sold),
    }
    assert auc_scores["model"] > auc_scores["age_alone"] + 0.05
    metrics = dict(
        tuple(row.values())
        for row in read_published_rows(spark, f"{job_run.output}/quality")
    )
    assert metrics == pytest.approx(auc_scores, abs=0.005)

    model = SaleModel.load(spark, f"{job_run.output}/model")
    scored_df = model.predict(read_listings_with_city_key(spark, marketplace))
    reloaded_scores = dict(collect_tuples(scored_df, "property_id", "sold_probability"))
    assert [reloaded_scores[n] for n in predictions.index] == pytest.approx(
        list(predictions.sold_probability)
    )


@pytest.mark.runs("segment_listings")
def test_clustering_converges_with_low_within_cluster_variance(spark, run, priced):
    job_run = run("segment_listings")
    segments = index_by_listing(job_run).segment
    log_features = np.log(
        priced[["price", "sqft", "bedrooms", "bathrooms"]] + [0, 0, 1, 1]
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    assert list(segments.index) == list(points.index) and set(segments) == set(range(8))
    centroids = points.groupby(segments).mean().to_numpy()
    squared_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_squared_distances = squared_distances[np.arange(len(points)), segments]
    assert (assigned_squared_distances == squared_distances.min(axis=1)).mean() >= 0.95
    assert assigned_squared_distances.sum() <= 0.3 * (points.to_numpy() ** 2).sum()
    segment_sizes = {
        row["segment"]: row["listing_count"]
        for row in read_published_rows(spark, job_run.output)
    }
    assert segment_sizes == Counter(segments)


@pytest.mark.runs("recommend_listings")
def test_recommendations_beat_popularity_baseline(spark, run, tables):
    user_ids = {row["user_id"] for row in tables["users"]}
    listing_ids = {row["property_id"] for row in tables["listings"]}
    saves_by_user = defaultdict(dict)
    for row in sorted(
        tables["favorites"], key=lambda r: (r["created_at"], r["property_id"])
    ):
        if row["user_id"] in user_ids and row["property_id"] in listing_ids:
            saves_by_user[row["user_id"]].setdefault(row["property_id"])
    held_out = {
        user_id: saved_ids.popitem()[0]
        for user_id, saved_ids in saves_by_user.items()
        if len(saved_ids) > 1
    }

    job_run = run("recommend_listings")
    recommendations = defaultdict(dict)
    for row in job_run.rows:
        recommendations[row["user_id"]][row["property_id"]] = row["row_no"]
    assert recommendations.keys() == saves_by_user.keys() and len(
        job_run.rows
    ) == 10 * len(saves_by_user)
    for user_id, rank_by_listing in recommendations.items():
        assert sorted(rank_by_listing.values()) == list(range(1, 11))
        assert (
            rank_by_listing.keys() <= listing_ids
            and rank_by_listing.keys().isdisjoint(saves_by_user[user_id])
        )

    save_counts = Counter(
        listing_id for saved_ids in saves_by_user.values() for listing_id in saved_ids
    )
    popular_ids = sorted(
        save_counts, key=lambda listing_id: (-save_counts[listing_id], listing_id)
    )[:200]
    hits = sum(
        listing_id in recommendations[user_id]
        for user_id, listing_id in held_out.items()
    )
    baseline_hits = sum(
        listing_id in [n for n in popular_ids if n not in saves_by_user[user_id]][:10]
        for user_id, listing_id in held_out.items()
    )
    assert hits >= 3 * baseline_hits
    expected_metrics = {
        "held_out_saves": len(held_out),
        "hits": hits,
        "baseline_hits": baseline_hits,
    }
    assert read_published_rows(spark, f"{job_run.output}/quality") == [expected_metrics]


def test_recommends_remaining_listings_when_fewer_than_k_are_unsaved(spark, tmp_path):
    root = write_tables(
        tmp_path,
        listings=[make_listing(n) for n in range(1, 13)],
        favorites=[make_favorite(n, 1, n) for n in range(1, 11)]
        + [make_favorite(99, 2, 1)],
    )
    saves_df = read_table(spark, root, FAVORITES).select("user_id", "property_id")
    listings_df = read_listings_with_city_key(spark, root).select(
        "property_id", *MARKET_KEYS
    )
    recommendations_df, _ = recommend(saves_df, listings_df, k=3)
    assert sorted(collect_tuples(recommendations_df)) == [
        (1, 1, 11),
        (1, 2, 12),
        (2, 1, 2),
        (2, 2, 3),
        (2, 3, 4),
    ]


def test_price_model_trains_on_all_listings_including_outliers(
    spark, marketplace, priced, monkeypatch
):
    training_counts = []
    original_fit = LinearScore.fit

    def spy_fit(estimator, df, features, label, weight):
        training_counts.append(df.where(f"{weight} > 0").count())
        return original_fit(estimator, df, features, label, weight)

    monkeypatch.setattr(LinearScore, "fit", spy_fit)
    PriceModel.fit(read_listings_with_city_key(spark, marketplace).where(IS_PRICED))
    assert set(training_counts) == {len(priced)}


@pytest.mark.runs("predict_listing_sold")
def test_held_out_statuses_do_not_leak_into_predictions(spark, run, tables, tmp_path):
    perturbed_rows = [
        (
            row | {"status": "sold"}
            if row["property_id"] % 5 == 0 and row["status"]
            else row
        )
        for row in tables["listings"]
    ]
    rerun_df = predict_listing_sold(
        spark, write_tables(tmp_path, listings=perturbed_rows)
    )
    expected = index_by_listing(run("predict_listing_sold")).sold_probability.to_dict()
    assert dict(
        collect_tuples(rerun_df, "property_id", "sold_probability")
    ) == pytest.approx(expected)


def test_recommendations_beat_baseline_under_popularity_skew_without_leakage(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    listings = [make_listing(n, city=f"Town {n // 10}") for n in range(400)]
    saves_by_user = [
        [0, *(user_id % 40 * 10 + 1 + rng.permutation(9)[:2])] for user_id in range(600)
    ]
    saves_by_user = [rng.permutation(saved_ids).tolist() for saved_ids in saves_by_user]

    def run_recommender(name: str, get_held_out_id) -> list[tuple]:
        favorites = [
            make_favorite(
                3 * user_id + day, user_id, listing_id, NOW + timedelta(days=day)
            )
            for user_id, saved_ids in enumerate(saves_by_user)
            for day, listing_id in enumerate(
                [*saved_ids[:2], get_held_out_id(saved_ids)]
            )
        ]
        parent_tables = {
            "users": [make_user(n) for n in range(600)],
            "listings": listings,
        }
        root = write_tables(tmp_path / name, favorites=favorites, **parent_tables)
        return sorted(collect_tuples(recommend_listings(spark, root, f"{root}/out")))

    assert run_recommender("real", lambda saved_ids: saved_ids[2]) == run_recommender(
        "spoiled", lambda saved_ids: 10
    )
    (metrics,) = read_published_rows(spark, f"{tmp_path}/real/out/quality")
    assert metrics["hits"] >= 1.5 * metrics["baseline_hits"] > 0


def test_evaluation_does_not_broadcast_recommendations_despite_small_files(spark):
    recommendations_df = spark.range(200_000).selectExpr(
        "id DIV 10 AS user_id", "id % 10 AS property_id"
    )
    recommendations_df = materialize(recommendations_df)
    held_out_df = spark.range(20_000).selectExpr(
        "id AS user_id", "id % 20 AS property_id"
    )
    metrics_df = _evaluate_recommendations(
        held_out_df, recommendations_df, recommendations_df
    )
    assert not [
        node
        for node in collect_plan_nodes(metrics_df)
        if "Broadcast" in node.nodeName()
    ]
    assert collect_tuples(metrics_df) == [(20_000, 10_000, 10_000)]
