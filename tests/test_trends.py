"""Tests for price indices, cohort retention and functional dependencies on small tables with known results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from gablework.plans.analytics.trends import (
    monthly_price_index,
    signup_cohort_retention,
)
from gablework.plans.quality.dependencies import (
    profile_functional_dependencies,
    discover_column_dependencies,
)
from tests.support import (
    NOW,
    collect_dicts,
    make_favorite,
    make_inquiry,
    make_listing,
    collect_shuffle_stats,
    collect_tuples,
    make_user,
    write_tables,
)


def make_listings(rows: list[tuple[str, int, int]]) -> list[dict]:
    """Build listings dated in 2023 from (city, month, price) tuples."""
    return [
        make_listing(n, city=city, listing_at=datetime(2023, month, 9), price=price)
        for n, (city, month, price) in enumerate(rows)
    ]


def compute_price_index(spark, input_dir, rows) -> dict[int, float | None]:
    index_rows = collect_dicts(
        monthly_price_index(
            spark, write_tables(input_dir, listings=make_listings(rows))
        )
    )
    return {row["month_start"].month: row["price_index"] for row in index_rows}


def test_price_index_matches_least_squares_for_overlapping_markets(spark, tmp_path):
    rng = random.Random(3)
    city_months = [(city, month) for city in range(1, 8) for month in (city, city + 1)]
    rows = [
        (*city_month, rng.randint(1, 10**9))
        for city_month in city_months
        for _ in range(rng.choice([1, 2, 40]))
    ]
    rows += [(1, 1, 7)] * 200
    design_matrix = [
        [*np.eye(7)[city - 1], *np.eye(8)[month - 1][1:]] for city, month, _ in rows
    ]
    month_effects = np.linalg.lstsq(
        design_matrix, np.log([price / 700 for *_, price in rows])
    )[0][7:]
    scaled_rows = [
        (f"town {city}", month, price * (1 + (city == 4)))
        for city, month, price in rows
    ]
    expected = {1: 100, **dict(enumerate(100 * np.exp(month_effects), 2))}
    assert compute_price_index(spark, tmp_path, scaled_rows) == pytest.approx(
        expected, rel=1e-9
    )


def test_price_index_is_null_for_months_disconnected_from_base_month(spark, tmp_path):
    rows = [("Pärnu", 2, 100), ("PARNU ", 2, 100), ("parnu", 3, 150), ("Tartu", 3, 9)]
    rows += [
        ("Narva", 5, 10),
        ("Narva", 6, 20),
        ("Kunda", 1, 5),
        ("Pärnu", 7, 0),
        ("Pärnu", 1, -1),
    ]
    expected = {1: None, 2: 100, 3: pytest.approx(150), 5: None, 6: None}
    assert compute_price_index(spark, tmp_path / "some", rows) == expected
    assert compute_price_index(spark, tmp_path / "one", rows[:1]) == {2: 100}
    assert compute_price_index(spark, tmp_path / "none", []) == {}


def test_retention_counts_only_activity_between_signup_and_now(spark, tmp_path):
    signup_at = datetime(2023, 12, 20)
    one_second = timedelta(seconds=1)
    input_dir = write_tables(
        tmp_path,
        users=[
            make_user(n, created_at=signup_at if n < 5 else NOW + one_second)
            for n in range(1, 6)
        ],
        listings=[
            make_listing(1, 1, listing_at=signup_at),
            make_listing(2, 2, listing_at=signup_at - one_second),
        ],
        favorites=[
            make_favorite(1, 1, 77, NOW),
            make_favorite(2, 1, 77, NOW),
            make_favorite(3, 9, 1, NOW),
        ],
        inquiries=[
            make_inquiry(1, 2, inquiry_at=NOW, agent_id=4),
            make_inquiry(2, 3, 1, NOW + one_second),
        ],
    )
    assert sorted(collect_tuples(signup_cohort_retention(spark, input_dir))) == [
        (date(2023, 12, 1), 0, 4, 1, 1, 0.25),
        (date(2023, 12, 1), 1, 4, 0, 0, 0),
        (date(2023, 12, 1), 2, 4, 2, 1, 0.5),
    ]


def test_dependencies_normalize_full_strings_and_allow_null_dependents(spark, tmp_path):
    long_text = "ä" * 20_000
    rows = [
        ("1", "Pärnu", long_text),
        ("1", "PARNU ", long_text.upper()),
        ("1", "Tartu", f"{long_text}!"),
    ]
    rows += [("", "Tartu", None), ("", "Tartu", ""), (None, "Narva", None)]
    listings = [
        make_listing(n, zipcode=z, city=c, description=d)
        for n, (z, c, d) in enumerate(rows)
    ]
    actual = collect_tuples(
        discover_column_dependencies(spark, write_tables(tmp_path, listings=listings))
    )
    actual = {row[:3]: row[3:] for row in actual}
    assert len(actual) == 224 and actual["users", "email", "username"] == (
        0,
        0,
        0,
        None,
    )
    assert actual["listings", "zipcode", "city"] == (5, 2, 1, pytest.approx(2 / 3))
    assert actual["listings", "zipcode", "description"] == (
        5,
        2,
        2,
        pytest.approx(1 / 3),
    )
    assert actual["listings", "description", "city"] == (4, 3, 0, 1)


def test_dependency_shuffle_scales_with_columns_not_column_pairs(spark):
    df = spark.range(2000).selectExpr(*(f"xxhash64(id, {i}) AS c{i}" for i in range(8)))
    assert (
        sum(
            count
            for _, count in collect_shuffle_stats(
                profile_functional_dependencies(df, df.columns)
            )
        )
        < 9 * 2000
    )


def test_dependencies_are_exact_with_skewed_values_and_control_characters(
    spark, as_if_large
):
    rng = random.Random(5)
    # The control characters are synthetic test data.
    values = [None, "", "\0", "\1", "a\0b", "b" * 44, *map(str, range(40))]
    weights = [30, 30, *[3] * 4, *[1] * 40]
    table = {name: rng.choices(values, weights, k=300) for name in "xyz"}
    expected = []
    for determinant, dependent in permutations(table, 2):
        groups = defaultdict(Counter)
        for determinant_value, dependent_value in zip(
            table[determinant], table[dependent]
        ):
            groups[determinant_value][dependent_value] += 1
        del groups[None]
        compared_count = sum(group.total() for group in groups.values())
        consistent_count = sum(max(group.values()) for group in groups.values())
        expected.append(
            (
                determinant,
                dependent,
                compared_count,
                len(groups),
                compared_count - consistent_count,
            )
        )
    actual = collect_tuples(
        profile_functional_dependencies(
            spark.createDataFrame(pa.table(table)), list(table)
        )
    )
    assert sorted(row[:5] for row in actual) == expected
