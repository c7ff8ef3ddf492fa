"""Tests that key lookups find every stored match while minimizing rows read and shuffled."""

from __future__ import annotations

import pytest

from gablework.plans.loading import stored_keys
from gablework.plans.loading.load import Load
from gablework.plans.loading.stored_keys import KEYS_PER_PAGE, UniqueKeyIndex
from gablework.plans.quality.keys import check_unique_composites
from gablework.plans.seeding import generators, growth
from gablework.plans.seeding.database import TableSizes
from gablework.schema import FAVORITES, USERS
from gablework.sources.store import Store
from tests.support import (
    counting_rows,
    make_favorite,
    make_image,
    make_listing,
    collect_shuffle_stats,
    read_stored_rows,
    collect_tuples,
    make_user,
    write_tables,
)

N_FAVORITES = 400_000


def create_favorites_df(spark, start: int, stop: int, step: int = 1):
    """Create favorites across 1,000 users, deriving (user_id, property_id) from the favorite ID."""
    return spark.range(start, stop, step, 2).selectExpr(
        "id AS favorite_id",
        "id % 1000 AS user_id",
        "id DIV 1000 AS property_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS created_at",
    )


def find_existing_ids(key_index: UniqueKeyIndex, incoming_df) -> set[int]:
    matched_keys = set(collect_tuples(key_index.among(incoming_df))) & set(
        collect_tuples(incoming_df, "user_id", "property_id")
    )
    return {1000 * property_id + user_id for user_id, property_id in matched_keys}


@pytest.fixture
def small_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def pairs(spark, tmp_path, small_broadcasts) -> UniqueKeyIndex:
    users = [make_user(n) for n in range(1000)]
    listings = [make_listing(n) for n in range(500)]
    store = Store(spark, write_tables(tmp_path, users=users, listings=listings))
    store.table(FAVORITES).append(
        create_favorites_df(spark, 0, N_FAVORITES), f"filled.until-{N_FAVORITES - 1}"
    )
    return UniqueKeyIndex(store, FAVORITES, *FAVORITES.unique_keys)


def test_small_batch_avoids_full_key_scan(spark, pairs):
    def load_and_count_reads(label: str, start_id: int):
        incoming_df = create_favorites_df(
            spark, start_id, 2 * N_FAVORITES, N_FAVORITES // 10
        )
        incoming_df = incoming_df.selectExpr(
            "favorite_id AS seq", "0L AS batch_id", *FAVORITES.names[1:]
        )
        with counting_rows(spark) as row_counts:
            load_counts = Load(pairs.store, FAVORITES, label).run(incoming_df)
        assert (load_counts.skipped_rows, load_counts.loaded_rows) == (
            10,
            10,
        ) and row_counts["shuffled"] < 1000
        return row_counts["read"]

    assert load_and_count_reads("scanning", 1) > N_FAVORITES
    pairs.refresh()
    assert load_and_count_reads("probing", 2) < 21 * KEYS_PER_PAGE < N_FAVORITES / 10


def test_index_lookups_stay_consistent_with_table(spark, pairs):
    table = pairs.store.table(FAVORITES)
    small_batch_df = create_favorites_df(spark, N_FAVORITES - 2, N_FAVORITES + 4)
    pairs.refresh()
    table.append(create_favorites_df(spark, N_FAVORITES, N_FAVORITES + 1))
    assert find_existing_ids(pairs, small_batch_df) == {
        N_FAVORITES - 2,
        N_FAVORITES - 1,
        N_FAVORITES,
    }
    pairs.refresh()
    large_batch_df = create_favorites_df(spark, 0, 2 * N_FAVORITES, 100)
    assert find_existing_ids(pairs, large_batch_df) == set(
        range(0, N_FAVORITES + 1, 100)
    )
    table.replace(table.read().filter(f"favorite_id <> {N_FAVORITES - 1}"))
    assert find_existing_ids(pairs, small_batch_df) == {N_FAVORITES - 2, N_FAVORITES}
    pairs.refresh()
    assert (
        find_existing_ids(pairs, small_batch_df) == {N_FAVORITES - 2, N_FAVORITES}
        and find_existing_ids(pairs, small_batch_df.limit(0)) == set()
    )
    table.reset()
    assert (
        find_existing_ids(pairs, small_batch_df) == set()
        and not pairs.sorted_copy().exists()
    )


def test_refresh_compacts_small_runs_without_rewriting_large_run(
    spark, pairs, monkeypatch
):
    monkeypatch.setattr(stored_keys, "MAX_RUNS", 3)
    pairs.refresh()
    (large_run,) = pairs.sorted_copy().folders()
    for favorite_id in range(N_FAVORITES, N_FAVORITES + 5):
        pairs.store.table(FAVORITES).append(
            create_favorites_df(spark, favorite_id, favorite_id + 1)
        )
        pairs.refresh()
        assert large_run in (runs := pairs.sorted_copy().folders()) and len(runs) <= 3
    existing_ids = find_existing_ids(
        pairs, create_favorites_df(spark, N_FAVORITES - 1, N_FAVORITES + 9)
    )
    assert existing_ids == set(range(N_FAVORITES - 1, N_FAVORITES + 5))


def test_string_keys_are_normalized_for_lookup(spark, tmp_path, as_if_large):
    store = Store(
        spark,
        write_tables(tmp_path, users=[make_user(n, f"Mägi{n} ") for n in range(9000)]),
    )
    username_index = UniqueKeyIndex(store, USERS, USERS.unique_keys[0])
    username_index.refresh()
    incoming_df = spark.createDataFrame(
        [("magi7",), (" magi8",), (None,)], "username string"
    )
    assert collect_tuples(username_index.among(incoming_df)) == [("MAGI7",)]


def test_grow_store_shuffles_few_stored_keys(spark, pairs):
    with counting_rows(spark) as row_counts:
        new_favorites_df = growth.grow_store(pairs.store, TableSizes(0, 0, 0, 200, 0))[
            FAVORITES
        ]
    assert (
        len(
            set(
                collect_tuples(
                    new_favorites_df.filter("property_id >= 400"),
                    "user_id",
                    "property_id",
                )
            )
        )
        == 200
    )
    assert row_counts["shuffled"] < N_FAVORITES / 50


def test_grow_store_generates_each_candidate_once_across_batches(
    spark, tmp_path, monkeypatch
):
    rows = {
        "users": [make_user(n) for n in range(10)],
        "listings": [make_listing(n) for n in range(10)],
        "favorites": [make_favorite(n, n % 10, n // 10) for n in range(50)],
    }
    single_batch_store, multi_batch_store = (
        Store(spark, write_tables(tmp_path / name, **rows)) for name in "ab"
    )
    sizes = TableSizes(0, 0, 0, 20, 0)
    id_batches = []
    original_generate = generators.generate_favorites
    growth.grow_store(single_batch_store, sizes)

    def generate_spy(*args):
        id_batches.append(
            sorted(
                n for (n,) in collect_tuples(original_generate(*args), "favorite_id")
            )
        )
        return original_generate(*args)

    monkeypatch.setattr(generators, "generate_favorites", generate_spy)
    monkeypatch.setattr(growth, "_draws_for", lambda *_: 15)
    growth.grow_store(multi_batch_store, sizes)
    assert len(id_batches) > 1 and sum(id_batches, []) == list(
        range(1, 15 * len(id_batches) + 1)
    )
    assert read_stored_rows(
        spark, multi_batch_store.root, FAVORITES
    ) == read_stored_rows(spark, single_batch_store.root, FAVORITES)
    monkeypatch.undo()
    with pytest.raises(ValueError, match="Only 30 pairs"):
        growth.grow_store(multi_batch_store, TableSizes(0, 0, 0, 31, 0))


def test_urls_are_shuffled_only_for_candidate_duplicates(spark, tmp_path, as_if_large):
    images = [make_image(n, n // 5, n % 5) for n in range(20_000)]
    images += [
        make_image(-n, n // 5, 9, img_url=f"HTTPS://img.example/{n} ")
        for n in (10, 20, 30)
    ]
    duplicates_df = check_unique_composites(
        spark, write_tables(tmp_path, property_images=images)
    )
    assert sum(
        count
        for columns, count in collect_shuffle_stats(duplicates_df)
        if "img_url" in columns
    ) in range(3, 7)
    assert sorted(collect_tuples(duplicates_df)) == [
        ("image_url", -n, n // 5, 2) for n in (30, 20, 10)
    ]
