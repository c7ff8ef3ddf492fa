"""Tests for scalar expressions: collation, literals, timestamps and seeded random values."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from gablework.functions import clock, text
from gablework.functions.draws import SeededRandom
from gablework.operators.defaults import with_defaults
from gablework.schema import FAVORITES, IMAGES, INQUIRIES, LISTINGS, USERS
from tests.odd_rows import SPECIAL_CHARS_TEXT, DST_GAP_TIME
from tests.support import (
    NOW,
    assert_uniform_distribution,
    collect_dicts,
    collect_tuples,
)


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_collation_key_ignores_only_case_accents_and_trailing_spaces(spark):
    expected_keys = {
        "Mägi  ": "MAGI",
        "straße": "STRASE",
        "šõüžéñçý": "SOUZENCY",
        " lead": " LEAD",
        "tab\t": "TAB\t",
        "hard\xa0": "HARD\xa0",
        "a\u0308": "A\u0308",
        "жора": "ЖОРА",
        "   ": "",
    }
    actual = evaluate(
        spark, *[text.collation_key(text.literal(value)) for value in expected_keys]
    )
    assert actual == list(expected_keys.values())


def test_literals_round_trip_edge_case_values(spark):
    values = [
        SPECIAL_CHARS_TEXT,
        "' OR ''='",
        "${spark.master}",
        "%_\\%",
        "",
        None,
        -(2**63),
        2**63 - 1,
    ]
    assert evaluate(spark, *map(text.literal, values)) == values


def test_time_arithmetic_ignores_session_time_zone(spark):
    start = clock.timestamp_literal(DST_GAP_TIME)
    end = clock.timestamp_literal(DST_GAP_TIME + timedelta(hours=2))
    tz_aware_time = datetime(2024, 2, 15, 14, 0, 0, 999, timezone(timedelta(hours=2)))
    expressions = [
        clock.seconds_between(start, end),
        clock.add_seconds(end, -7200),
        clock.timestamp_literal(tz_aware_time),
    ]
    assert evaluate(spark, *expressions) == [7200, DST_GAP_TIME, NOW]


def test_seeded_random_is_uniform_independent_and_partition_invariant(spark):
    def generate_rows(seed, num_partitions):
        rng = SeededRandom(seed, "test", "id")
        columns = [f"{rng.integer('a', -2, 2)} AS a", f"{rng.choice('b', 'wxyz')} AS b"]
        return collect_tuples(
            spark.range(0, 5000, 1, num_partitions).selectExpr(*columns)
        )

    rows = generate_rows(1, num_partitions=1)
    assert (
        rows == generate_rows(1, num_partitions=7) != generate_rows(2, num_partitions=1)
    )
    assert {a for a, _ in rows} == {-2, -1, 0, 1, 2}
    assert_uniform_distribution(rows, 20)


@pytest.mark.parametrize(
    ("spec", "defaults"),
    [
        (USERS, {"phone_number": None, "created_at": NOW}),
        (
            LISTINGS,
            {
                "zipcode": None,
                "description": None,
                "listing_at": NOW,
                "status": "active",
            },
        ),
        (IMAGES, {"img_order": 1, "alt_text": None}),
        (FAVORITES, {"created_at": NOW}),
        (
            INQUIRIES,
            {
                "agent_id": None,
                "message": None,
                "phone_number": None,
                "inquiry_at": NOW,
            },
        ),
    ],
    ids=str,
)
def test_defaults_apply_only_to_missing_columns(spark, spec, defaults):
    column_names = [column.name for column in spec.value_columns]
    nulls_df = spark.range(1).selectExpr(
        *[f"string(NULL) AS {name}" for name in column_names]
    )
    assert collect_dicts(with_defaults(nulls_df, spec, NOW)) == [
        dict.fromkeys(column_names)
    ]
    result_df = with_defaults(nulls_df.drop(*defaults), spec, NOW)
    assert result_df.columns == column_names
    assert collect_dicts(result_df) == [dict.fromkeys(column_names) | defaults]
    with pytest.raises(ValueError, match=column_names[0]):
        with_defaults(nulls_df.drop(column_names[0]), spec, NOW)
