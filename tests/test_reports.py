"""Test the standard reports and their query plans on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from gablework.operators.ranking import SHORTLIST_ROWS
from gablework.plans.reports import standard
from gablework.plans.reports.ad_hoc import ad_hoc_sql
from gablework.plans.reports.batch import run_all_reports
from gablework.plans.reports.full_lists import (
    all_active_listings_by_price,
    all_favorite_listings,
)
from tests.support import (
    make_favorite,
    make_image,
    make_inquiry,
    make_listing,
    read_published_rows,
    collect_tuples,
    make_user,
    write_tables,
)

REPORTS_WITH_JOINS = [
    "listings_per_user",
    "favorite_listings",
    "most_photographed",
    "recent_inquiries",
]


@pytest.fixture
def village(tmp_path):
    favorite_pairs = [(1, 3), (3, 1), (2, 2), (2, 77), (4, 4)]
    return write_tables(
        tmp_path / "village",
        users=[
            make_user(1, "Zoe"),
            make_user(2, "anna"),
            make_user(3, "Ärni"),
            make_user(4, "_x"),
        ],
        listings=[
            make_listing(1, 1, city="Pärnu"),
            make_listing(2, 1, city="parnu"),
            make_listing(3, 2, city="Pärnu", price=30_000, status="sold"),
            make_listing(4, 2, price=90_000, status=None),
            make_listing(5, 99, price=40_000),
        ],
        property_images=[
            make_image(1, 2),
            make_image(2, 2, 7),
            make_image(3, 3),
            make_image(4, 77),
        ],
        favorites=[make_favorite(n, *pair) for n, pair in enumerate(favorite_pairs)],
        inquiries=[
            make_inquiry(1, 1, 1, datetime(2024, 1, 16, 12)),
            make_inquiry(2, 1, 1, datetime(2024, 1, 16, 11, 59, 59)),
            make_inquiry(3, 2, 3),
            make_inquiry(4, 3, 2, datetime(2024, 3, 1)),
            make_inquiry(5, 3, 4),
            make_inquiry(6, 99, 1),
        ],
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cheapest_listings_break_ties_by_id(spark, village):
    actual = collect_tuples(
        standard.cheapest_listings(spark, village), "row_no", "property_id"
    )
    assert actual == [(1, 5), (2, 1), (3, 2)]


def test_users_without_listings_have_zero_count(spark, village):
    actual = collect_tuples(
        standard.listings_per_user(spark, village, k=None), "username", "listing_count"
    )
    assert actual == [("Zoe", 2), ("anna", 2), ("Ärni", 0), ("_x", 0)]


def test_popular_cities_groups_spelling_variants_with_exclusive_threshold(
    spark, village
):
    assert collect_tuples(standard.popular_cities(spark, village, more_than=2)) == [
        (1, "Pärnu", 3)
    ]


def test_favorites_sort_by_normalized_name_and_exclude_orphans(spark, village):
    actual = collect_tuples(
        standard.favorite_listings(spark, village), "username", "address"
    )
    assert actual == [
        ("anna", "2 Oak"),
        ("Ärni", "1 Oak"),
        ("Zoe", "3 Oak"),
        ("_x", "4 Oak"),
    ]


def test_listings_without_images_have_zero_count(spark, village, as_if_large):
    actual = collect_tuples(
        standard.most_photographed(spark, village), "property_id", "image_count"
    )
    assert actual == [(2, 2), (3, 1), (1, 0), (4, 0), (5, 0)]


def test_recent_inquiries_has_inclusive_cutoff_and_no_upper_bound(spark, village):
    assert collect_tuples(standard.recent_inquiries(spark, village), "inquiry_id") == [
        (4,),
        (5,),
        (1,),
    ]


def test_top_k_considers_ties_beyond_candidate_limit(spark, tmp_path, as_if_large):
    ids = range(1, SHORTLIST_ROWS + 50)
    input_dir = write_tables(
        tmp_path,
        users=[make_user(n, "same") for n in ids],
        listings=[make_listing(1)],
        favorites=[make_favorite(-n, n) for n in ids],
    )
    actual = collect_tuples(
        standard.favorite_listings(spark, input_dir, k=2), "favorite_id"
    )
    assert actual == [(-ids[-1],), (-ids[-2],)]


def test_plans_push_down_filters_prune_columns_and_avoid_shuffles(spark, village):
    cheapest_plan = get_executed_plan(standard.cheapest_listings(spark, village))
    assert (
        "EqualTo(status,active)" in cheapest_plan and "description" not in cheapest_plan
    )
    recent_plan = get_executed_plan(standard.recent_inquiries(spark, village))
    assert (
        "GreaterThanOrEqual(inquiry_at" in recent_plan
        and "password_hash" not in recent_plan
    )
    for plan in (cheapest_plan, recent_plan):
        assert "TakeOrderedAndProject" in plan and " Exchange " not in plan


@pytest.mark.parametrize("job", [all_active_listings_by_price, all_favorite_listings])
def test_full_list_is_sorted_across_output_files(
    spark, marketplace, tmp_path, many_slices, job
):
    count = job(spark, marketplace, str(tmp_path)).count()
    files = sorted(tmp_path.glob("*/part-*.parquet"))
    row_numbers = [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, count + 1))


def test_report_failure_is_recorded_and_other_reports_still_run(
    spark, village, tmp_path
):
    # Deliberately corrupted for the test.
    Path(village, "property_images.parquet").write_bytes(b"not parquet")
    digest = run_all_reports(spark, village, str(tmp_path / "out"))
    runs = {
        run["report"]: run
        for run in read_published_rows(spark, str(tmp_path / "out" / "runs"))
    }
    assert [name for name, run in runs.items() if run["error"]] == ["most_photographed"]
    assert (
        runs["cheapest_listings"]["row_count"] == 3
        and runs["cheapest_listings"]["seconds"] > 0
    )
    assert digest.count() == sum(run["row_count"] or 0 for run in runs.values())


def test_ad_hoc_sql_supports_text_normalization_and_parameters(spark, village):
    statement = "SELECT count(*) FROM properties WHERE fold(city) = fold(:city)"
    assert collect_tuples(
        ad_hoc_sql(spark, village, statement, {"city": "PARNU "})
    ) == [(3,)]
