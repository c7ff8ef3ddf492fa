"""Tests that archiving moves each row at most once, creates no orphans and resumes after failure."""

from __future__ import annotations

from datetime import datetime

import pytest

from gablework.plans.maintenance.archive import (
    DEFAULT_CUTOFF,
    archive_store,
    build_archive_report,
)
from gablework.plans.maintenance.layout import partition_tables
from gablework.schema import FAVORITES, LISTINGS, TABLES, USERS
from gablework.sources.store import Store
from tests.support import (
    sort_by_id,
    make_favorite,
    make_image,
    make_inquiry,
    make_listing,
    stopping_after_write,
    read_stored_rows,
    collect_tuples,
    make_user,
    write_tables,
)

BEFORE_CUTOFF = datetime(2023, 8, 15, 11, 59, 59)
# Ids expected to be archived from the ``stores`` fixture, in TABLES order.
ARCHIVED_IDS = [[5, 6], [3], [2], [2], [2]]


def find_orphans(tables: dict[str, list[dict]]) -> set[tuple]:
    ids = {
        spec: {None, *(row[spec.key] for row in tables[spec.name])} for spec in TABLES
    }
    return {
        (spec.name, row[spec.key], key.column)
        for spec in TABLES
        for key in spec.foreign_keys
        for row in tables[spec.name]
        if row[key.column] not in ids[key.parent]
    }


def collect_ids_by_table(store: Store) -> list[list[int]]:
    return [
        sorted(row_id for (row_id,) in collect_tuples(store.read(spec), spec.key))
        for spec in TABLES
    ]


@pytest.fixture
def stores(spark, tmp_path) -> tuple[Store, Store]:
    """Return the live and archive stores.

    User 2 is referenced only by a listing that is itself retained by references. User 4 is
    referenced by a single inquiry, as both its user and its agent.
    """
    root = write_tables(
        tmp_path / "live",
        users=[make_user(n) for n in range(1, 7)],
        listings=[
            make_listing(1, 1),
            make_listing(2, 2, status="sold"),
            make_listing(3, 5, status="sold"),
        ],
        property_images=[make_image(1, 2), make_image(2, 3), make_image(3, 99)],
        favorites=[
            make_favorite(1, 3, 2, DEFAULT_CUTOFF),
            make_favorite(2, 6, 3, BEFORE_CUTOFF),
        ],
        inquiries=[
            make_inquiry(1, 4, 2, agent_id=4),
            make_inquiry(2, 99, 3, BEFORE_CUTOFF, agent_id=6),
        ],
    )
    return Store(spark, root), Store(spark, str(tmp_path / "old"))


@pytest.mark.runs("archive_old_rows")
def test_archive_is_lossless_and_idempotent_and_creates_no_orphans(spark, run, tables):
    live_root, archive_root = (
        f"{run('archive_old_rows').output}/{name}" for name in ("store", "archive")
    )
    remaining = {spec.name: read_stored_rows(spark, live_root, spec) for spec in TABLES}
    for spec in TABLES:
        assert sort_by_id(
            remaining[spec.name] + read_stored_rows(spark, archive_root, spec)
        ) == sort_by_id(tables[spec.name])
    assert find_orphans(remaining) <= find_orphans(tables)
    all_tables = [
        Store(spark, root).table(spec)
        for root in (live_root, archive_root)
        for spec in TABLES
    ]
    versions = [table.version() for table in all_tables]
    archive_store(Store(spark, live_root), Store(spark, archive_root), DEFAULT_CUTOFF)
    assert versions == [table.version() for table in all_tables]


@pytest.mark.parametrize(
    "table", ["old/inquiries", "live/property_images", "old/listings"]
)
def test_restart_matches_uninterrupted_run(spark, stores, table):
    live, archive = stores
    archive.create_tables()
    initial_orphans = find_orphans(
        {spec.name: read_stored_rows(spark, live.root, spec) for spec in TABLES}
    )
    with stopping_after_write(table):
        archive_store(live, archive, DEFAULT_CUTOFF)
    assert (
        find_orphans(
            {spec.name: read_stored_rows(spark, live.root, spec) for spec in TABLES}
        )
        <= initial_orphans
    )
    archive_store(live, archive, DEFAULT_CUTOFF)
    assert collect_ids_by_table(archive) == ARCHIVED_IDS and collect_ids_by_table(
        live
    ) == [[1, 2, 3, 4], [1, 2], [1, 3], [1], [1]]


def test_later_cutoff_appends_to_archive_and_ids_are_not_reused(stores):
    live, archive = stores
    partition_tables(live, live)
    archive_store(live, archive, DEFAULT_CUTOFF)
    retained_df = build_archive_report(live, archive, DEFAULT_CUTOFF).filter(
        "outcome = 'held'"
    )
    expected = [("listings", 2, 2), *(("users", n, 1) for n in (1, 2, 3, 4))]
    assert (
        sorted(collect_tuples(retained_df, "table_name", "row_id", "held_by"))
        == expected
    )
    assert collect_ids_by_table(archive) == ARCHIVED_IDS

    archive_store(live, archive, datetime(2025, 1, 1))
    assert collect_ids_by_table(live) == [
        [1],
        [1],
        [3],
        [],
        [],
    ] and collect_ids_by_table(archive)[0] == [2, 3, 4, 5, 6]
    live.table(LISTINGS).replace(live.read(LISTINGS))
    assert [live.next_id(spec) for spec in (USERS, LISTINGS, FAVORITES)] == [7, 4, 3]
    with pytest.raises(ValueError, match="its own archive"):
        archive_store(live, live, DEFAULT_CUTOFF)
