"""Tests that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest

from gablework.schema import TABLES
from tests.support import fold


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=3)


@pytest.mark.runs("approx_column_profile")
def test_column_profile(run, tables):
    profile = run("approx_column_profile").rows
    actual = {(row.pop("table_name"), row.pop("column_name")): row for row in profile}
    assert len(actual) == 36
    for spec in TABLES:
        rows = tables[spec.name]
        for column in spec.columns:
            values = [row[column.name] for row in rows if row[column.name] is not None]
            distinct = set(map(fold, values) if column.is_text else values)
            assert actual[spec.name, column.name] == {
                "row_count": len(rows),
                "null_count": len(rows) - len(values),
                "max_bytes": (
                    max(len(v.encode()) for v in values) if column.is_text else None
                ),
                "distinct_estimate": close_to(len(distinct)),
            }


@pytest.mark.runs("approx_inquirers_per_city")
def test_inquirers_per_city(run, tables):
    cities = {row["property_id"]: fold(row["city"]) for row in tables["listings"]}
    inquirer_ids = defaultdict(list)
    for row in tables["inquiries"]:
        if row["property_id"] in cities:
            for period in (f"{row['inquiry_at']:%Y-%m}", "all"):
                inquirer_ids[cities[row["property_id"]], period].append(row["user_id"])
    actual = sorted(
        tuple(row.values()) for row in run("approx_inquirers_per_city").rows
    )
    expected_groups = sorted(inquirer_ids.items())
    assert actual == [
        (*key, len(ids), close_to(len(set(ids)))) for key, ids in expected_groups
    ]


@pytest.mark.runs("approx_price_quantiles")
def test_price_quantiles(run, tables):
    prices_by_market = defaultdict(list)
    for row in tables["listings"]:
        if row["status"] == "active":
            prices_by_market[fold(row["city"]), row["property_type"]].append(
                row["price"]
            )
    actual = run("approx_price_quantiles").rows
    assert len(actual) == len(prices_by_market)
    for row in actual:
        prices = sorted(prices_by_market[row["city_key"], row["property_type"]])
        n = len(prices)
        assert row["listing_count"] == n
        for name, quantile in (
            ("price_p10", 0.1),
            ("price_p50", 0.5),
            ("price_p90", 0.9),
        ):
            ranks = [rank for rank, price in enumerate(prices, 1) if price == row[name]]
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)
