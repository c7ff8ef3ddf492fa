"""Test the shape, distributions, constraints and reproducibility of generated tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
import pytest

from gablework.operators.id_set import IdRanks
from gablework.operators.key_pool import KeyPool
from gablework.plans.seeding import generators, single_tables
from gablework.plans.seeding.database import TableSizes, seed_store
from gablework.plans.seeding.lookalike_texts import resample_texts
from gablework.schema import FAVORITES, INQUIRIES, LISTINGS, TABLES, USERS
from gablework.sources.store import Store
from tests.support import (
    NOW,
    assert_uniform_distribution,
    sort_by_id,
    fold,
    make_inquiry,
    is_valid,
    make_listing,
    read_published_rows,
    collect_shuffle_stats,
    read_stored_rows,
    collect_tuples,
    write_tables,
)


def get_buckets_by_id(
    rows: list[dict], key: str, num_buckets: int = 10
) -> dict[int, int]:
    """Map each ID to its quantile bucket (deciles by default). Looking up an unknown ID fails."""
    return {
        row[key]: i * num_buckets // len(rows) for i, row in enumerate(sort_by_id(rows))
    }


def assert_numbered_from_one(rows: list[dict], key: str) -> None:
    assert sorted(row[key] for row in rows) == list(range(1, len(rows) + 1))


def assert_uniform_over_past_days(rows: list[dict], column: str, days: int) -> None:
    ages = [(NOW - row[column]).total_seconds() for row in rows]
    assert all(age.is_integer() and 0 < age <= days * 86_400 for age in ages)
    assert_uniform_distribution([(age - 1) // (days * 8_640) for age in ages], 10)


@pytest.mark.runs("seed_users")
def test_seed_users(run, tables):
    rows = run("seed_users").rows
    assert 0.9 * len(tables["users"]) <= len(rows) <= len(tables["users"])
    assert_numbered_from_one(rows, "user_id")
    assert_uniform_over_past_days(rows, "created_at", 1825)
    for column in ("username", "email"):
        assert len({fold(row[column]) for row in rows}) == len(rows)
    for row in rows:
        assert is_valid(USERS, row)
        assert re.fullmatch(r"[A-Za-z._]+\d{1,4}", row["username"])
        assert re.fullmatch(r"\+372\d{8}", row["phone_number"])


def test_duplicate_usernames_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(
        generators.invented, "username", lambda rng: rng.choice("name", "aAbBcC")
    )
    rows = collect_tuples(
        generators.generate_users(spark, 60, 1, NOW), "user_id", "username"
    )
    assert sorted(n for n, _ in rows) == [1, 2, 3]
    assert sorted(name.lower() for _, name in rows) == ["a", "b", "c"]


@pytest.mark.runs("seed_listings")
def test_seed_listings(run, tables):
    rows = run("seed_listings").rows
    owner_buckets = get_buckets_by_id(tables["users"], "user_id")
    assert len(rows) == len(tables["listings"])
    assert_numbered_from_one(rows, "property_id")
    assert_uniform_over_past_days(rows, "listing_at", 730)
    assert_uniform_distribution([owner_buckets[row["owner_id"]] for row in rows], 10)
    assert_uniform_distribution([(row["city"], row["state"]) for row in rows], 36)
    assert_uniform_distribution(
        [(row["status"], row["property_type"]) for row in rows], 15
    )
    assert_uniform_distribution(
        [(row["bedrooms"], row["bathrooms"]) for row in rows], 35
    )
    assert_uniform_distribution(
        [int(row["price"] - 30_000) * 10 // 970_001 for row in rows], 10
    )
    assert_uniform_distribution([(row["sqft"] - 400) * 10 // 9_601 for row in rows], 10)
    for row in rows:
        assert is_valid(LISTINGS, row) and re.fullmatch(r"\d{5}", row["zipcode"])
        assert re.fullmatch(r"([A-Z][a-z ]+\. ?){3}", row["description"])


@pytest.mark.runs("seed_property_images")
def test_seed_property_images(spark, run, tables):
    rows = sort_by_id(run("seed_property_images").rows)
    num_samples = len(tables["property_images"])
    num_slots = 10 * len(tables["listings"])
    assert abs(
        len(rows) - num_slots * (1 - math.exp(-num_samples / num_slots))
    ) <= 3 * math.sqrt(num_samples)
    report = read_published_rows(
        spark, f"{run('seed_property_images').output}/_seeded/property_images"
    )
    assert report == [{"offered_rows": num_samples, "stored_rows": len(rows)}]
    assert_numbered_from_one(rows, "img_id")
    assert len({(row["property_id"], row["img_order"]) for row in rows}) == len(rows)
    listing_buckets = get_buckets_by_id(tables["listings"], "property_id")
    assert_uniform_distribution(
        [(listing_buckets[row["property_id"]], row["img_order"]) for row in rows], 100
    )
    sample_ids = []
    for row in rows:
        assert row["alt_text"] == "Property {property_id} image {img_order}".format(
            **row
        )
        url_pattern = (
            r"https://[a-z.]+/seed/{property_id}-{img_order}-(\d+)/800/600".format(
                **row
            )
        )
        sample_ids.append(int(re.fullmatch(url_pattern, row["img_url"])[1]))
    assert (
        sample_ids[0] == 0
        and sample_ids == sorted(set(sample_ids))
        and sample_ids[-1] < num_samples
    )


@pytest.mark.runs("seed_favorites")
def test_seed_favorites(run, tables):
    rows = run("seed_favorites").rows
    pairs = {(row["user_id"], row["property_id"]) for row in rows}
    assert len(pairs) == len(rows) == len(tables["favorites"])
    assert_numbered_from_one(rows, "favorite_id")
    assert {row["created_at"] for row in rows} == {NOW}
    user_buckets = get_buckets_by_id(tables["users"], "user_id", 5)
    listing_buckets = get_buckets_by_id(tables["listings"], "property_id", 5)
    assert_uniform_distribution(
        [(user_buckets[u], listing_buckets[p]) for u, p in pairs], 25
    )


@pytest.mark.runs("seed_inquiries")
def test_seed_inquiries(run, tables):
    rows = run("seed_inquiries").rows
    assert len(rows) == len(tables["inquiries"])
    assert_numbered_from_one(rows, "inquiry_id")
    assert_uniform_over_past_days(rows, "inquiry_at", 365)
    user_buckets = get_buckets_by_id(tables["users"], "user_id")
    listing_buckets = get_buckets_by_id(tables["listings"], "property_id")
    assert_uniform_distribution(
        [(user_buckets[r["user_id"]], listing_buckets[r["property_id"]]) for r in rows],
        100,
    )
    agent_buckets = [
        user_buckets[row["agent_id"]] for row in rows if row["agent_id"] is not None
    ]
    assert abs(len(agent_buckets) - 0.2 * len(rows)) <= 6 * math.sqrt(0.16 * len(rows))
    assert_uniform_distribution(agent_buckets, 10)
    assert all(
        row["phone_number"] is None and row["message"].count(".") == 2 for row in rows
    )


@pytest.mark.runs("sample_foreign_key")
def test_sampled_foreign_keys_are_valid_and_unbiased_by_id_gaps(run, tables):
    rows = run("sample_foreign_key").rows
    user_buckets = get_buckets_by_id(tables["users"], "user_id")
    assert [row["inquiry_id"] for row in sort_by_id(rows)] == [
        row["inquiry_id"] for row in sort_by_id(tables["inquiries"])
    ]
    assert_uniform_distribution(
        [user_buckets[row["drawn_user_id"]] for row in rows], 10
    )
    expected = (
        len(rows)
        * sum(n - 1 not in user_buckets for n in user_buckets)
        / len(user_buckets)
    )
    after_gap_count = sum(row["drawn_user_id"] - 1 not in user_buckets for row in rows)
    assert abs(after_gap_count - expected) <= 6 * math.sqrt(expected)


@pytest.mark.runs("seed_database")
def test_seeded_database_has_contiguous_ids_and_valid_rows(run, tables):
    n = len(tables["listings"])
    metrics = {r["table_name"]: r for r in run("seed_database").rows}
    for row in metrics.values():
        assert (row["offered_rows"], row["min_id"], row["bad_rows"]) == (n, 1, 0)
        assert row["max_id"] == row["stored_rows"]
    assert [
        metrics[spec.name]["stored_rows"] for spec in (LISTINGS, FAVORITES, INQUIRIES)
    ] == [n] * 3
    assert 0.9 * n <= metrics["users"]["stored_rows"] <= n
    assert abs(
        metrics["property_images"]["stored_rows"] - 0.95163 * n
    ) <= 2 * math.sqrt(n)


@pytest.mark.runs("seed_database")
def test_resumed_seeding_matches_uninterrupted_run(
    spark, run, tables, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    sizes = TableSizes.equal(len(tables["listings"]))
    monkeypatch.setattr(generators, "_MIN_ROWS_PER_TASK", 2000)
    with monkeypatch.context() as patch:
        patch.setattr(
            generators, "image_url", lambda *_: "IF(draw > 99, raise_error('stop'), '')"
        )
        with pytest.raises(Exception, match="stop"):
            seed_store(store, sizes)
    assert [spec.name for spec in TABLES if store.table(spec).is_empty()] == [
        "property_images"
    ]
    seed_store(store, sizes)
    for spec in TABLES:
        assert read_stored_rows(spark, store.root, spec) == read_stored_rows(
            spark, run("seed_database").output, spec
        )
    with pytest.raises(ValueError, match="isn't empty"):
        seed_store(store, sizes, seed=1)


@pytest.mark.runs("reseed_database")
def test_reseeding_replaces_all_tables_using_default_ratios(run, tables):
    n = len(tables["listings"])
    metrics = {r["table_name"]: r for r in run("reseed_database").rows}
    for spec, ratio in zip(TABLES, (0.1, 1, 5, 0.5, 0.25)):
        row = metrics[spec.name]
        assert row["rows_before"] == len(tables[spec.name])
        assert row["offered_rows"] == math.ceil(ratio * n) >= row["stored_rows"]
        assert (row["min_id"], row["max_id"], row["bad_rows"]) == (
            1,
            row["stored_rows"],
            0,
        )
    assert abs(
        metrics["property_images"]["stored_rows"] - 3.93469 * n
    ) <= 5 * math.sqrt(n)


@pytest.mark.runs("seed_audit_and_report")
def test_end_to_end_pipeline_passes_all_stages(run):
    stages = sort_by_id(run("seed_audit_and_report").rows)
    assert [stage["stage"] for stage in stages[:3]] == ["create", "seed", "audit"]
    assert len(stages) == 9 and all(
        stage["passed"] and stage["seconds"] > 0 for stage in stages
    )


def test_unsatisfiable_requests_fail_before_writing(spark, tmp_path):
    output = tmp_path / "store"
    source = write_tables(
        tmp_path / "source", listings=[make_listing(1)], inquiries=[make_inquiry(1)]
    )
    with pytest.raises(ValueError, match="empty parent"):
        single_tables.seed_listings(spark, source, str(output))
    with pytest.raises(ValueError, match="empty parent"):
        single_tables.sample_foreign_key(spark, source)
    with pytest.raises(ValueError, match="different pairs"):
        generators.generate_favorites(spark, 7, KeyPool(2), KeyPool(3), 1, NOW)
    assert not output.exists()


@pytest.mark.runs("seed_lookalike_listings")
def test_synthetic_listings_preserve_proportions_and_price_distribution(run, tables):
    generated = (
        run("seed_lookalike_listings").result.to_pandas().astype({"price": float})
    )
    source = pd.DataFrame(tables["listings"]).astype({"price": float})
    source = source[source.status.notna() & (source.price > 0) & (source.sqft > 0)]
    source = source.assign(city_key=source.city.map(fold))
    assert sorted(generated.property_id) == list(range(1, 2 * len(source) + 1))
    assert (generated.price > 0).all() and (generated.sqft > 0).all()
    market_columns = ["city_key", "property_type"]
    strata_columns = [*market_columns, "status"]
    assert (
        generated.groupby(strata_columns)
        .size()
        .equals(2 * source.groupby(strata_columns).size())
    )
    large_markets = [
        (key, group)
        for key, group in source.groupby(market_columns)
        if len(group) >= 300
    ]
    assert large_markets
    for key, group in large_markets:
        expected = group[["price", "sqft"]]
        actual = generated.groupby(market_columns).get_group(key)[["price", "sqft"]]
        assert list(actual.median()) == pytest.approx(list(expected.median()), rel=0.05)
        assert abs(actual.rank().corr() - expected.rank().corr()).max(axis=None) < 0.05
    assert len(
        generated.merge(source, on=[*market_columns, "sqft", "price"])
    ) < 0.01 * len(generated)


@pytest.mark.runs("seed_lookalike_database")
def test_synthetic_database_is_larger_valid_and_statistically_similar(
    spark, run, tables
):
    job_run = run("seed_lookalike_database")
    for row in job_run.rows:
        source_value = row["source_value"]
        generated_value = row["generated_value"]
        match row["measure"].partition(":")[0]:
            case "violations":
                assert generated_value == 0
            case "rows":
                assert 1.8 * source_value <= generated_value <= 2 * source_value
            case "mean_day":
                assert abs(generated_value - source_value) < 5
            case "rows_per_parent":
                assert generated_value == pytest.approx(source_value, rel=0.05)
            case "mean_length":
                assert generated_value == pytest.approx(source_value, rel=0.05)
            case "largest_share" if source_value > 0.01:
                assert generated_value == pytest.approx(source_value, rel=0.1)
    name_counts = Counter(
        row["username"]
        for row in read_stored_rows(spark, job_run.output, USERS) + tables["users"]
    )
    assert all(
        name_counts[row["username"]] == 1
        for row in read_stored_rows(spark, job_run.output, USERS)
    )


@pytest.mark.runs("seed_lookalike_database")
def test_synthetic_database_preserves_text_length_vocabulary_and_moderate_skew(
    spark, run, tables
):
    output = run("seed_lookalike_database").output
    for spec, column in ((LISTINGS, "description"), (INQUIRIES, "message")):
        source, generated = pd.DataFrame(tables[spec.name]), pd.DataFrame(
            read_stored_rows(spark, output, spec)
        )
        expected, actual = source[column].dropna(), generated[column].dropna()
        assert actual.str.len().mean() == pytest.approx(
            expected.str.len().mean(), rel=0.05
        )
        assert actual.str.count("\n").mean() == pytest.approx(
            expected.str.count("\n").mean(), rel=0.2
        )
        source_vocab, generated_vocab = (
            set(texts.str.split(r"(?<=[.?!])\s").explode())
            for texts in (expected, actual)
        )
        assert (
            len(source_vocab & generated_vocab) > 0.8 * len(source_vocab)
            and actual.isin(expected).mean() < 0.8
        )
    frequencies = [
        df.property_id.value_counts(normalize=True).to_numpy()
        for df in (source, generated)
    ]
    num_frequent = (frequencies[0] > 0.004).sum()
    assert frequencies[0][num_frequent - 1] < 0.01
    assert frequencies[1][:num_frequent] == pytest.approx(
        frequencies[0][:num_frequent], rel=0.15
    )
    listings = pd.DataFrame(read_stored_rows(spark, output, LISTINGS))
    assert listings.description.str.encode("utf-8").str.len().max() > 55_000
    assert (
        listings.listing_at.isin(
            [row["listing_at"] for row in tables["listings"]]
        ).mean()
        < 0.01
    )


def test_resample_texts_avoids_shuffling_sentences_for_small_vocabulary(spark, request):
    text_expr = "concat('Room ', id % 13, '. Floor ', id % 7, '.') AS text"
    texts_df = spark.range(500).selectExpr("id", text_expr)
    resampled_df = resample_texts(texts_df, 2, seed=1)
    assert collect_shuffle_stats(resampled_df) == [({"id", "place", "shape"}, 1000)]
    rows = sorted(collect_tuples(resampled_df))
    assert [list(map(len, samples)) for _, samples in rows] == [
        [len(t)] * 2 for _, t in collect_tuples(texts_df)
    ]
    request.getfixturevalue("as_if_large")
    assert sorted(collect_tuples(resample_texts(texts_df, 2, seed=1))) == rows


@pytest.mark.parametrize("repeated", [[], [63]])
def test_bitmap_ranks_match_join_results(spark, repeated):
    ids = sorted([-65, -64, -1, 0, 5, 62, 63, 64, 127, *repeated])
    ranked_df = spark.createDataFrame(list(enumerate(ids)), "place bigint, id bigint")
    df = spark.range(-70, 200)
    actual = collect_tuples(
        IdRanks.of(ranked_df, "id", "place").attach(df, "id", "place", df)
    )
    assert len(actual) == 270 + len(repeated)
    assert sorted((rank, n) for n, rank in actual if rank is not None) == list(
        enumerate(ids)
    )
