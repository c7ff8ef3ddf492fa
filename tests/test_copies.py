"""Tests for growing, restoring, masking, reconciling and comparing database copies."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter

import pytest

from gablework.plans.maintenance.masking import mask_database
from gablework.plans.maintenance.reconcile import (
    apply_changes,
    find_changed_ids,
    write_changes,
)
from gablework.plans.quality.distributions import (
    CATEGORICAL_COLUMNS,
    compare_distributions,
)
from gablework.plans.seeding import generators
from gablework.plans.seeding.database import TableSizes
from gablework.plans.seeding.growth import grow_store
from gablework.schema import FAVORITES, IMAGES, INQUIRIES, LISTINGS, TABLES, USERS
from gablework.sources.store import Store
from tests.support import (
    assert_uniform_distribution,
    sort_by_id,
    make_favorite,
    fold,
    make_image,
    make_inquiry,
    is_valid,
    make_listing,
    read_published_rows,
    collect_shuffle_stats,
    stopping_after_write,
    read_stored_rows,
    collect_tuples,
    make_user,
    write_tables,
)


def get_unique_key_values(spec, row) -> set[tuple]:
    return {
        (
            key.name,
            *(fold(v) if isinstance(v, str) else v for v in map(row.get, key.columns)),
        )
        for key in spec.unique_keys
    }


@pytest.mark.runs("grow_database")
def test_growth_continues_id_sequence_and_preserves_key_constraints(spark, run, tables):
    result = run("grow_database")
    num_listings = len(tables["listings"])
    deciles = {}
    counts = {
        row["table_name"]: row
        for row in read_published_rows(spark, f"{result.output}/_grown")
    }
    for spec in TABLES:
        old_rows, rows = sort_by_id(tables[spec.name]), read_stored_rows(
            spark, result.output, spec
        )
        new_rows, first_id = rows[len(old_rows) :], old_rows[-1][spec.key] + 1
        assert rows[: len(old_rows)] == old_rows and all(
            is_valid(spec, row) for row in new_rows
        )
        ids = sorted(
            row["row_id"] for row in result.rows if row["table_name"] == spec.name
        )
        assert (
            ids
            == [row[spec.key] for row in new_rows]
            == list(range(first_id, first_id + len(new_rows)))
        )
        assert len(new_rows) == num_listings - counts[spec.name]["skipped_rows"]
        assert len(new_rows) >= (0.7 if spec is IMAGES else 1) * num_listings
        key_counts = Counter(
            value for row in rows for value in get_unique_key_values(spec, row)
        )
        assert all(
            key_counts[value] == 1
            for row in new_rows
            for value in get_unique_key_values(spec, row)
        )
        deciles[spec] = {
            row[spec.key]: i * 10 // len(rows) for i, row in enumerate(rows)
        }
        for key in () if spec is IMAGES else spec.foreign_keys:
            parent_ids = [
                row[key.column] for row in new_rows if row[key.column] is not None
            ]
            assert_uniform_distribution(
                (deciles[key.parent][parent_id] for parent_id in parent_ids), 10
            )


def test_interrupted_growth_resumes_and_fills_remaining_favorite_pairs(
    spark, tmp_path, monkeypatch
):
    pairs = [
        (user_id, property_id) for user_id in (1, 2, 3) for property_id in (1, 2, 3, 4)
    ]
    rows = {
        "users": [make_user(1), make_user(2)],
        "listings": [make_listing(n) for n in (1, 2, 3)],
        "favorites": [make_favorite(n, *pair) for n, pair in enumerate(pairs[:9], 1)],
    }
    store, baseline = (
        Store(spark, write_tables(tmp_path / name, **rows)) for name in "ab"
    )
    grow_store(baseline, sizes := TableSizes(1, 1, 1, 3, 2))
    with monkeypatch.context() as patch:
        patch.setattr(generators, "image_url", lambda *_: "raise_error('stop')")
        with pytest.raises(Exception, match="stop"):
            grow_store(store, sizes)
    grow_store(store, sizes)
    assert [len(read_stored_rows(spark, store.root, spec)) for spec in TABLES] == [
        3,
        4,
        1,
        12,
        2,
    ]
    assert (
        sorted(collect_tuples(store.read(FAVORITES), "user_id", "property_id")) == pairs
    )
    assert all(
        read_stored_rows(spark, store.root, s)
        == read_stored_rows(spark, baseline.root, s)
        for s in TABLES
    )


@pytest.mark.runs("dump_and_restore_database")
def test_restore_matches_row_by_row_insert(run, tables):
    expected = []
    restored_ids = {spec: {None} for spec in TABLES}
    for spec in TABLES:
        existing_keys = set()
        for row in sort_by_id(tables[spec.name]):
            if not is_valid(spec, row):
                outcome = ["invalid", None, None]
            elif any(
                row[key.column] not in restored_ids[key.parent]
                for key in spec.enforced_keys
            ):
                outcome = ["orphan", None, None]
            elif existing_keys & get_unique_key_values(spec, row):
                outcome = ["duplicate", None, None]
            else:
                existing_keys |= get_unique_key_values(spec, row)
                restored_ids[spec].add(row[spec.key])
                non_time_columns = [c for c in spec.value_columns if not c.is_time]
                values = [
                    fold(row[c.name]).lower() if c.choices else row[c.name]
                    for c in non_time_columns
                ]
                timestamp = next((row[c.name] for c in spec.columns if c.is_time), None)
                serialized = "|".join(
                    "<null>" if value is None else str(value) for value in values
                )
                outcome = ["restored", timestamp, serialized]
            expected.append((spec.name, row[spec.key], *outcome))
    rows = run("dump_and_restore_database").rows
    assert sorted(tuple(row.values()) for row in rows) == sorted(expected)


def test_masked_values_differ_by_seed(spark, tmp_path):
    export_dir = write_tables(
        tmp_path,
        users=[make_user(1)],
        listings=[make_listing(1)],
        inquiries=[make_inquiry(1)],
    )
    first, second = (
        set(collect_tuples(mask_database(spark, export_dir, seed=seed)))
        for seed in (1, 2)
    )
    assert len(first) == len(second) and {row[-1] for row in first & second} == {None}


def test_change_detection_does_not_shuffle_text_columns(spark, tmp_path, as_if_large):
    listings = [make_listing(n, description="Roomy. " * 50) for n in range(100)]
    updated_listings = [
        listings[1] | {"description": None, "zipcode": listings[1]["description"]},
        *listings[2:],
    ]
    old_store = Store(spark, write_tables(tmp_path / "old", listings=listings))
    new_store = Store(spark, write_tables(tmp_path / "new", listings=updated_listings))
    changed_ids_df = find_changed_ids(old_store, new_store, LISTINGS)
    assert all(
        columns <= {"property_id", "old", "new"}
        for columns, _ in collect_shuffle_stats(changed_ids_df)
    )
    assert sorted(collect_tuples(changed_ids_df)) == [(0,), (1,)]


@pytest.mark.parametrize("stop_after", ["users", "listings"])
def test_interrupted_reconciliation_leaves_no_orphans(spark, tmp_path, stop_after):
    old_store, new_store = (
        Store(
            spark,
            write_tables(
                tmp_path / str(n), users=[make_user(n)], listings=[make_listing(1, n)]
            ),
        )
        for n in (1, 2)
    )
    write_changes(old_store, new_store, changes_path := str(tmp_path / "changes"))
    with stopping_after_write(stop_after):
        apply_changes(old_store, changes_path)
    assert collect_tuples(old_store.read(LISTINGS), "owner_id")[0] in collect_tuples(
        old_store.read(USERS), "user_id"
    )
    apply_changes(old_store, changes_path)
    assert all(
        read_stored_rows(spark, old_store.root, s)
        == read_stored_rows(spark, new_store.root, s)
        for s in (USERS, LISTINGS)
    )


def assert_masked(original: str | None, masked: str | None) -> None:
    if original is None or not fold(original):
        assert masked == original
    else:
        assert fold(masked) not in ("", fold(original))
        assert len(fold(original)) < 8 or fold(original) not in fold(masked)


@pytest.mark.runs("mask_database")
def test_masking_replaces_pii_and_preserves_duplicates_and_other_columns(
    spark, run, tables
):
    result = run("mask_database")
    reported_values = {
        tuple(row.values())[:3]: row["masked_value"] for row in result.rows
    }
    mappings = {
        name: set() for name in ("username", "email", "address", "phone_number")
    }
    for spec in TABLES:
        masked_rows = read_stored_rows(spark, result.output, spec)
        for original, masked in zip(
            sort_by_id(tables[spec.name]), masked_rows, strict=True
        ):
            assert is_valid(spec, masked) or not is_valid(spec, original)
            for name in spec.names:
                if name not in (*mappings, "password_hash", "description", "message"):
                    assert masked[name] == original[name]
                    continue
                assert (
                    reported_values.pop((spec.name, original[spec.key], name))
                    == masked[name]
                )
                assert_masked(original[name], masked[name])
                if name in mappings and masked[name] != original[name]:
                    mappings[name].add((fold(original[name]), fold(masked[name])))
    assert not reported_values
    for pairs in mappings.values():
        assert len(dict(pairs)) == len({masked for _, masked in pairs}) == len(pairs)
    assert all(
        re.fullmatch(r"\+372\d{8,16}", masked) for _, masked in mappings["phone_number"]
    )


def test_masked_value_does_not_contain_original(spark, tmp_path):
    rows = {
        USERS: [make_user(1, email="Example.COM", phone_number="+3725618")],
        LISTINGS: [make_listing(n, description="Courtyard") for n in range(40)],
    }
    export_dir = write_tables(
        tmp_path, **{spec.name: table_rows for spec, table_rows in rows.items()}
    )
    originals = {
        (spec.name, row[spec.key]): row
        for spec, table_rows in rows.items()
        for row in table_rows
    }
    for table, row_id, column, masked in collect_tuples(
        mask_database(spark, export_dir)
    ):
        assert_masked(originals[table, row_id][column], masked)


def test_apply_changes_syncs_old_store_idempotently(spark, tmp_path):
    before = {
        "users": [make_user(1), make_user(2), make_user(3)],
        "property_images": [make_image(1)],
    }
    after = {
        "users": [make_user(1), make_user(3, "User3 ", phone_number="")],
        "property_images": [make_image(1)],
        "inquiries": [make_inquiry(8)],
    }
    old_store = Store(spark, write_tables(tmp_path / "old", **before))
    new_store = Store(spark, write_tables(tmp_path / "new", **after))
    changes_path = str(tmp_path / "changes")
    assert sorted(
        collect_tuples(write_changes(old_store, new_store, changes_path))
    ) == [
        ("inquiries", 8, "insert", None),
        ("users", 2, "delete", None),
        ("users", 3, "update", "username,phone_number"),
    ]
    for _ in range(2):
        apply_changes(old_store, changes_path)
    assert {
        s.name: read_stored_rows(spark, old_store.root, s)
        for s in (USERS, IMAGES, INQUIRIES)
    } == after


def test_distribution_distances_match_reference_implementation(
    spark, marketplace, tables, many_slices
):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(compare_distributions(spark, marketplace))
    }
    assert len(actual) == 31
    for spec in TABLES:
        datasets = [
            tables[spec.name],
            {row["seq"]: row for row in tables[spec.delivery]}.values(),
        ]
        for column in spec.value_columns:
            a, b = (
                [r[column.name] for r in rows if r[column.name] is not None]
                for rows in datasets
            )
            null_rates = [
                1 - len(values) / len(rows) for values, rows in zip((a, b), datasets)
            ]
            if column.name in CATEGORICAL_COLUMNS:
                x, y, measure = (
                    Counter(map(fold, a)),
                    Counter(map(fold, b)),
                    "categories",
                )
                distance = sum(abs(x[v] / len(a) - y[v] / len(b)) for v in x | y) / 2
            else:
                x, y = (
                    sorted(map(len, values) if column.is_text else values)
                    for values in (a, b)
                )
                cdf_diffs = (
                    bisect_right(x, v) / len(x) - bisect_right(y, v) / len(y)
                    for v in x + y
                )
                distance = max(map(abs, cdf_diffs))
                measure = "lengths" if column.is_text else "values"
            assert actual[spec.name, column.name] == pytest.approx(
                (*null_rates, measure, distance)
            )
