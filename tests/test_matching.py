"""Bloom filters and row bitmaps retain the rows a join would, without shuffling them."""

from __future__ import annotations

from collections import Counter

import pytest

from gablework.operators import matching
from gablework.operators.matching import anti_join, prefilter_by_keys, semi_join
from tests.support import counting_rows, collect_shuffle_stats, collect_tuples

N_ROWS = 6_000


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """Return a skewed DataFrame backed by four Parquet files.

    A third of the rows share one join key, and some keys are null.
    """
    path = str(tmp_path_factory.mktemp("matching") / "rows")
    key_expr = "CASE WHEN id % 3 = 0 THEN 14 WHEN id % 100 <> 1 THEN id END AS key"
    source_df = spark.range(0, N_ROWS, 1, 4).selectExpr(
        "concat('row ', id) AS body", key_expr, "0 _metadata"
    )
    source_df.write.parquet(path)
    return spark.read.parquet(path).filter("body <> 'row 7'")


@pytest.fixture
def sevens(spark):
    return spark.range(0, 2 * N_ROWS, 7).selectExpr(
        "explode(array(id, id, NULL)) AS key"
    )


def assert_splits_like_a_join(source_df, matched_df, unmatched_df) -> None:
    is_match = {
        row: row[1] is not None and row[1] % 7 == 0 for row in collect_tuples(source_df)
    }
    assert Counter(collect_tuples(matched_df)) == Counter(
        row for row in collect_tuples(source_df) if is_match[row]
    )
    assert Counter(collect_tuples(unmatched_df)) == Counter(
        row for row in collect_tuples(source_df) if not is_match[row]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    actual = collect_tuples(
        prefilter_by_keys(spark.range(90_000), spark.range(0, 90_000, 3), ["id"])
    )
    assert {(n,) for n in range(0, 90_000, 3)} <= set(actual) and len(actual) < 30_100
    assert prefilter_by_keys(spark.range(9), spark.range(0), ["id"]).isEmpty()


def test_bloom_filter_stays_selective_with_fifty_million_keys(spark):
    filtered_df = prefilter_by_keys(
        spark.range(-(10**6), 10**6), spark.range(50_000_000), ["id"]
    )
    ((true_positives, false_positives),) = collect_tuples(
        filtered_df.selectExpr("count_if(id >= 0)", "count_if(id < 0)")
    )
    assert true_positives == 10**6 and false_positives < 10**6 * 0.01


@pytest.mark.parametrize(("n_keys", "most_others"), [(5_500, 0.05), (7_500, 0)])
def test_prefilter_falls_back_to_exact_match_above_bloom_capacity(
    spark, monkeypatch, n_keys, most_others
):
    monkeypatch.setattr(matching, "MAX_BLOCKS", 100)
    filtered_df = prefilter_by_keys(
        spark.range(-100_000, n_keys), spark.range(n_keys), ["id"]
    )
    ((true_positives, false_positives),) = collect_tuples(
        filtered_df.selectExpr("count_if(id >= 0)", "count_if(id < 0)")
    )
    assert true_positives == n_keys and false_positives <= 100_000 * most_others


def test_file_backed_rows_are_not_shuffled(rows, sevens, as_if_large):
    matched_df = semi_join(rows, sevens, ["key"])
    unmatched_df = anti_join(rows, sevens, ["key"])
    assert (
        collect_shuffle_stats(matched_df) == collect_shuffle_stats(unmatched_df) == []
    )
    assert_splits_like_a_join(rows, matched_df, unmatched_df)


def test_bitmaps_over_broadcast_limit_are_applied_in_batches(
    spark, rows, sevens, as_if_large, monkeypatch
):
    batch_counts = []
    original_materialize = matching.materialize

    def spy_materialize(df):
        with counting_rows(spark) as counts:
            materialized_df = original_materialize(df)
        batch_counts.extend([counts] if "body" in df.columns else [])
        return materialized_df

    monkeypatch.setattr(matching, "MAX_BLOCKS", 6)
    monkeypatch.setattr(matching, "materialize", spy_materialize)
    matched_df = prefilter_by_keys(rows, sevens, ["key"])
    assert [counts["shuffled"] for counts in batch_counts] == [0, 0]
    assert all(
        N_ROWS / 2 <= counts["read"] < N_ROWS / 2 + 20 for counts in batch_counts
    )
    assert_splits_like_a_join(rows, matched_df, anti_join(rows, sevens, ["key"]))


def test_rows_without_file_positions_fall_back_to_join(rows, sevens, as_if_large):
    exploded_df = rows.selectExpr("body", "explode(array(key, key + 1)) AS key")
    matched_df = semi_join(exploded_df, sevens, ["key"])
    unmatched_df = anti_join(exploded_df, sevens, ["key"])
    assert_splits_like_a_join(exploded_df, matched_df, unmatched_df)
