"""Loads match row-by-row database inserts and can resume after an interruption."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from gablework.plans.loading.appends import apply_defaults
from gablework.plans.loading.ledger import LoadRejectedError, OnError
from gablework.plans.loading.load import Load, load_store
from gablework.plans.loading.upsert import merge_listings
from gablework.schema import FAVORITES, IMAGES, INQUIRIES, LISTINGS, TABLES, USERS
from gablework.sources.deliveries import (
    fingerprint_delivery,
    read_delivery,
    read_delivery_with_defaults,
)
from gablework.sources.store import Store
from tests.support import (
    NOW,
    sort_by_id,
    collect_dicts,
    make_favorite,
    make_inquiry,
    make_listing,
    simulate_row_by_row_load,
    offer,
    read_rows,
    read_stored_rows,
    collect_tuples,
    make_user,
    write_rows,
    write_tables,
)

SKIP_DUPLICATES_JOBS = {
    "load_users_skip_duplicates": USERS,
    "load_images_skip_duplicates": IMAGES,
}


@pytest.mark.runs(*SKIP_DUPLICATES_JOBS)
@pytest.mark.parametrize("job", SKIP_DUPLICATES_JOBS)
def test_deduplication_on_two_unique_keys_matches_row_by_row_load(run, tables, job):
    expected, _ = simulate_row_by_row_load(SKIP_DUPLICATES_JOBS[job], tables)
    assert sort_by_id(run(job).rows) == expected


@pytest.mark.runs("load_all_tables")
def test_load_all_tables_loads_parents_first_and_is_idempotent(
    spark, run, tables, marketplace
):
    job_run = run("load_all_tables")
    expected_tables = dict(tables)
    store = Store(spark, job_run.output)
    load_store(store, marketplace)
    for spec in TABLES:
        loaded_rows, outcomes = simulate_row_by_row_load(spec, expected_tables)
        expected_tables[spec.name] = sort_by_id(
            expected_tables[spec.name] + loaded_rows
        )
        n_invalid = Counter(outcomes.values())["invalid"]
        assert {
            "table_name": spec.name,
            "rows_before": len(tables[spec.name]),
            "offered_rows": len(outcomes),
            "bad_rows": n_invalid,
            "skipped_rows": len(outcomes) - n_invalid - len(loaded_rows),
            "loaded_rows": len(loaded_rows),
            "rows_after": len(expected_tables[spec.name]),
            "max_id": expected_tables[spec.name][-1][spec.key],
        } in job_run.rows
        assert (
            read_stored_rows(spark, job_run.output, spec) == expected_tables[spec.name]
        )
        rejected_rows = collect_dicts(
            Load(store, spec, fingerprint_delivery(spark, marketplace, spec)).rejected()
        )
        assert all(row["reason"] for row in rejected_rows)
        expected_rejected_seqs = [
            seq for seq, outcome in outcomes.items() if outcome != "accepted"
        ]
        assert sorted(row["seq"] for row in rejected_rows) == expected_rejected_seqs


@pytest.mark.runs("upsert_listings")
def test_merge_listings_is_idempotent(spark, run, marketplace):
    store = Store(spark, run("upsert_listings").output)
    incoming_df = read_delivery(spark, marketplace, LISTINGS)
    rerun_df = merge_listings(store, incoming_df, Store(spark, marketplace))
    assert Counter(collect_tuples(rerun_df, "outcome")) == {
        ("unchanged",): len(run("upsert_listings").rows)
    }


def test_reloading_same_rows_skips_duplicates(spark, tmp_path):
    incoming_rows = [offer(make_favorite(seq, 1, seq % 2)) for seq in (5, 6, 7)]
    store = Store(spark, write_tables(tmp_path, incoming_favorites=incoming_rows))
    incoming_df = read_delivery(spark, store.root, FAVORITES)
    assert Load(store, FAVORITES, "monday").run(incoming_df).loaded_rows == 2
    assert Load(store, FAVORITES, "tuesday").run(incoming_df).skipped_rows == 3
    assert sorted(
        collect_tuples(store.read(FAVORITES), "favorite_id", "property_id")
    ) == [(1, 1), (2, 0)]


@pytest.fixture
def mailbox(spark, tmp_path):
    """Return a store with one inquiry, and 60 incoming inquiries in two batches.

    Only the last incoming inquiry is invalid: it references an unknown agent.
    """
    incoming_rows = [
        offer(make_inquiry(seq, message=f"no. {seq}"), 1 + seq // 20)
        for seq in range(39)
    ]
    incoming_rows += [
        offer(make_inquiry(seq, agent_id=9 if seq == 59 else 1), 2)
        for seq in range(39, 60)
    ]
    root = write_tables(
        tmp_path,
        users=[make_user(1)],
        listings=[make_listing(1)],
        inquiries=[make_inquiry(7)],
        incoming_inquiries=incoming_rows + incoming_rows[:5],
    )
    return Store(spark, root), read_delivery(spark, root, INQUIRIES)


def test_batch_with_invalid_row_is_rejected_and_reported(mailbox, as_if_large):
    store, incoming_df = mailbox
    load = Load(store, INQUIRIES, "today")
    counts = load.run(incoming_df)
    assert (counts.bad_rows, counts.skipped_rows, counts.loaded_rows) == (1, 39, 20)
    assert collect_tuples(load.refused_batches()) == [(2, 40, 1, "reference:agent_id")]
    loaded_rows = sorted(collect_tuples(load.loaded(), "inquiry_id", "message"))
    assert loaded_rows == [(8 + seq, f"no. {seq}") for seq in range(20)]


def test_on_error_fail_raises_before_writing(mailbox):
    store, incoming_df = mailbox
    with pytest.raises(LoadRejectedError, match="seq 59 breaks reference:agent_id"):
        Load(store, INQUIRIES, "today").run(incoming_df, OnError.FAIL)
    assert store.table(INQUIRIES).version() == 0
    counts = Load(store, INQUIRIES, "today").run(
        incoming_df.filter("seq < 59"), OnError.FAIL
    )
    assert counts.loaded_rows == 59


def test_interrupted_load_resumes_from_last_commit(mailbox):
    store, incoming_df = mailbox
    for stop_after, expected_count in [(0, 1), (1, 21), (None, 60), (None, 60)]:
        Load(store, INQUIRIES, "today").run(
            incoming_df, OnError.SKIP_ROW, None, 3, stop_after
        )
        ids = sorted(collect_tuples(store.read(INQUIRIES), "inquiry_id"))
        assert ids == [(n,) for n in range(7, 7 + expected_count)]


def test_resumed_load_fails_on_id_conflict_with_another_writer(mailbox):
    store, incoming_df = mailbox
    Load(store, INQUIRIES, "today").run(incoming_df, OnError.SKIP_ROW, stop_after=0)
    conflicting_df = store.read(INQUIRIES).selectExpr(
        "8L AS inquiry_id", *INQUIRIES.names[1:]
    )
    store.table(INQUIRIES).append(conflicting_df)
    with pytest.raises(RuntimeError, match="has changed"):
        Load(store, INQUIRIES, "today").run(incoming_df, OnError.SKIP_ROW)


def test_missing_delivery_columns_get_defaults(spark, tmp_path):
    root = write_tables(
        tmp_path, incoming_listings=[offer(make_listing(1, status="sold"))]
    )
    path = tmp_path / "incoming_listings.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["status", "listing_at"]), path)
    incoming_df = read_delivery_with_defaults(spark, root, LISTINGS, NOW)
    assert collect_tuples(incoming_df, "status", "listing_at") == [("active", NOW)]
    assert incoming_df.schema.simpleString() == LISTINGS.delivery_schema.simpleString()


def test_defaults_apply_only_to_files_missing_the_column(spark, tmp_path):
    delivery_dir = tmp_path / "incoming_listings.parquet"
    write_rows(delivery_dir / "a.parquet", LISTINGS.delivery, [offer(make_listing(1))])
    partial_schema_table = pq.read_table(delivery_dir / "a.parquet").drop_columns(
        ["status", "listing_at", "zipcode"]
    )
    pq.write_table(partial_schema_table, delivery_dir / "a.parquet")
    full_schema_rows = [
        offer(make_listing(2, status="sold", zipcode="007")),
        offer(make_listing(3, status=None)),
    ]
    write_rows(delivery_dir / "b.parquet", LISTINGS.delivery, full_schema_rows * 2)
    result_df = apply_defaults(spark, str(tmp_path))
    assert sorted(
        collect_tuples(result_df, "seq", "status", "listing_at", "zipcode")
    ) == [
        (1, "active", NOW, None),
        (2, "sold", full_schema_rows[0]["listing_at"], "007"),
        (3, None, full_schema_rows[1]["listing_at"], None),
    ]
    assert collect_tuples(result_df.filter("status = 'active'"), "seq") == [(1,)]
    status_omitted_df = apply_defaults(spark, str(tmp_path), omitted=["status"])
    assert collect_tuples(status_omitted_df, "status") == [("active",)] * 3
    with pytest.raises(ValueError, match="must supply"):
        apply_defaults(spark, str(tmp_path), omitted=["city"])


def test_load_resumes_after_delivery_is_moved_and_reordered(spark, mailbox, tmp_path):
    store, incoming_df = mailbox
    label = fingerprint_delivery(spark, store.root, INQUIRIES)
    Load(store, INQUIRIES, label).run(
        incoming_df, OnError.SKIP_ROW, commits=3, stop_after=1
    )
    rows = read_rows(tmp_path, INQUIRIES.delivery)
    other_root = write_tables(tmp_path / "other", incoming_inquiries=rows[1:])
    with pytest.raises(RuntimeError, match="must be finished first"):
        Load(store, INQUIRIES, fingerprint_delivery(spark, other_root, INQUIRIES)).run(
            incoming_df
        )
    moved_root = write_tables(tmp_path / "moved", incoming_inquiries=rows[::-1])
    resumed_load = Load(
        store, INQUIRIES, fingerprint_delivery(spark, moved_root, INQUIRIES)
    )
    resumed_load.run(
        read_delivery_with_defaults(spark, moved_root, INQUIRIES, NOW), OnError.SKIP_ROW
    )
    assert sorted(collect_tuples(store.read(INQUIRIES), "inquiry_id")) == [
        (n,) for n in range(7, 67)
    ]
    assert store.next_id(INQUIRIES) == 67
