"""Tests that streaming jobs handle late and duplicate rows, and that batch replay is idempotent."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from gablework.plans.loading.load import ledger_table
from gablework.schema import FAVORITES, INQUIRIES, LISTINGS, USERS
from gablework.sources import compaction
from gablework.sources.store import Store
from gablework.sources.table import Table
from gablework.streaming.bursts import track_bursts
from gablework.streaming.follow_ups import track_follow_ups
from gablework.streaming.keyed_table import KeyedTable
from gablework.streaming.live_reports import (
    track_city_sizes,
    track_daily_inquiries,
    track_recent_inquiries,
)
from gablework.streaming.loads import build_load_writer, validate_inquiry_stream
from gablework.streaming.runtime import run_available_now
from tests.support import (
    NOW,
    make_favorite,
    make_inquiry,
    make_listing,
    simulate_row_by_row_load,
    offer,
    read_published_rows,
    stopping_after_write,
    collect_tuples,
    make_user,
    write_rows,
    write_tables,
)


class FileStreamSource:
    """A streaming source backed by a directory; each ``send`` adds one Parquet file."""

    def __init__(self, spark, folder: Path, table: str, schema) -> None:
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def send(self, *rows: dict) -> None:
        file_index = len(list(self.folder.iterdir()))
        write_rows(self.folder / f"{file_index}.parquet", self.table, list(rows))


@pytest.fixture
def inquiries(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed", INQUIRIES.name, INQUIRIES.schema)


@pytest.fixture
def crash_and_restart():
    """Return a function that crashes a stream after its first write to ``table_name``, then restarts it."""

    def run(writer, table_name: str) -> None:
        with stopping_after_write(table_name):
            run_available_now(writer)
        run_available_now(writer)

    return run


def minutes_from_now(minutes: int):
    return NOW + timedelta(minutes=minutes)


@pytest.mark.runs("stream_load_users")
def test_stream_load_users_matches_row_by_row_load(run, tables):
    loaded_rows, outcomes = simulate_row_by_row_load(USERS, tables)
    user_ids = iter(row["user_id"] for row in loaded_rows)
    expected = [
        (seq, outcome, next(user_ids) if outcome == "accepted" else None)
        for seq, outcome in outcomes.items()
    ]
    assert (
        sorted(tuple(row.values()) for row in run("stream_load_users").rows) == expected
    )


@pytest.mark.runs("stream_load_favorites")
def test_stream_load_favorites_inserts_each_new_key_once(run, tables):
    expected_rows, _ = simulate_row_by_row_load(FAVORITES, tables)
    actual_rows = run("stream_load_favorites").rows
    assert sorted(row["favorite_id"] for row in actual_rows) == [
        row["favorite_id"] for row in expected_rows
    ]
    incoming_timestamps = defaultdict(set)
    for row in tables["incoming_favorites"]:
        incoming_timestamps[row["user_id"], row["property_id"]].add(row["created_at"])
    stored_timestamps = {
        (row["user_id"], row["property_id"]): row["created_at"] for row in actual_rows
    }
    assert stored_timestamps.keys() == {
        (row["user_id"], row["property_id"]) for row in expected_rows
    }
    assert all(
        ts is not None and ts in incoming_timestamps[key]
        for key, ts in stored_timestamps.items()
    )


def test_streaming_load_recovers_from_crash(spark, tmp_path, crash_and_restart):
    store = Store(
        spark, write_tables(tmp_path / "store", favorites=[make_favorite(7, 1, 1)])
    )
    source = FileStreamSource(
        spark, tmp_path / "feed", FAVORITES.delivery, FAVORITES.delivery_schema
    )
    source.send(offer(make_favorite(1, 1, 1)), offer(make_favorite(2, 1, 2)))
    crash_and_restart(
        build_load_writer(source.stream, store, FAVORITES), FAVORITES.name
    )
    assert sorted(
        collect_tuples(store.read(FAVORITES), "favorite_id", "property_id")
    ) == [(7, 1), (8, 2)]


def test_validated_inquiries_are_written_exactly_once(
    spark, tmp_path, crash_and_restart, monkeypatch
):
    parent_store = Store(
        spark,
        write_tables(tmp_path / "db", users=[make_user(1)], listings=[make_listing(1)]),
    )
    source = FileStreamSource(
        spark, tmp_path / "feed", INQUIRIES.delivery, INQUIRIES.delivery_schema
    )
    writer = validate_inquiry_stream(source.stream, parent_store, str(tmp_path / "out"))
    monkeypatch.delattr(Store, "parent_ids")
    first_batch = [offer(make_inquiry(5)), offer(make_inquiry(6, user_id=9))]
    source.send(*first_batch)
    run_available_now(writer)
    source.send(
        *first_batch, offer(make_inquiry(1)), offer(make_inquiry(2, message=" "))
    )
    crash_and_restart(writer, "accepted")
    for table, expected in (("accepted", [1, 5]), ("quarantine", [2, 6])):
        assert (
            sorted(
                row["seq"]
                for row in read_published_rows(spark, f"{tmp_path}/out/{table}")
            )
            == expected
        )


def test_late_inquiry_updates_daily_aggregate_once(
    inquiries, tmp_path, crash_and_restart
):
    writer, daily_table = track_daily_inquiries(inquiries.stream, str(tmp_path / "out"))
    old_event_time = NOW - timedelta(days=300)
    inquiries.send(
        make_inquiry(1, inquiry_at=old_event_time), make_inquiry(2, inquiry_at=NOW)
    )
    run_available_now(writer)
    inquiries.send(make_inquiry(3, inquiry_at=old_event_time, agent_id=4))
    crash_and_restart(writer, "result")
    expected = [
        (1, old_event_time.date(), 2, 1, old_event_time),
        (1, NOW.date(), 1, 0, NOW),
    ]
    assert sorted(collect_tuples(daily_table.read())) == expected


def test_restart_does_not_duplicate_recent_inquiries(
    inquiries, tmp_path, crash_and_restart
):
    parent_tables_dir = write_tables(
        tmp_path / "db", users=[make_user(1)], listings=[make_listing(1)]
    )
    writer, recent_table = track_recent_inquiries(
        inquiries.stream, parent_tables_dir, str(tmp_path / "out"), k=2
    )
    inquiries.send(
        *[make_inquiry(n, inquiry_at=minutes_from_now(n)) for n in (1, 2, 3)]
    )
    crash_and_restart(writer, "result")
    assert sorted(collect_tuples(recent_table.read(), "row_no", "inquiry_id")) == [
        (1, 3),
        (2, 2),
    ]


def test_recent_inquiries_commit_history_is_pruned(inquiries, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "COMPACT_EVERY", 2)
    parent_tables_dir = write_tables(
        tmp_path / "db", users=[make_user(1)], listings=[make_listing(1)]
    )
    writer, recent_table = track_recent_inquiries(
        inquiries.stream, parent_tables_dir, str(tmp_path / "out"), k=2
    )
    for n in (1, 2, 3):
        inquiries.send(make_inquiry(n, inquiry_at=minutes_from_now(n)))
        run_available_now(writer)
    assert sorted(collect_tuples(recent_table.read(), "row_no", "inquiry_id")) == [
        (1, 3),
        (2, 2),
    ]
    assert [commit.number for commit in recent_table.history().commits] == [2, 3]


def test_late_inquiries_merge_and_complete_bursts(
    inquiries, tmp_path, crash_and_restart
):
    writer, bursts = track_bursts(inquiries.stream, str(tmp_path / "out"))
    minutes_by_user = {
        1: [0, 30, 60, 90, 120, 180, 200, 220, 900, 900, 901],
        2: [0, 30],
    }
    inquiries.send(
        *[
            make_inquiry(0, user_id, 1, minutes_from_now(m))
            for user_id, minutes in minutes_by_user.items()
            for m in minutes
        ]
    )
    run_available_now(writer)
    assert bursts.read().count() == 3
    inquiries.send(
        make_inquiry(0, 1, 2, minutes_from_now(150)),
        make_inquiry(0, 2, 1, minutes_from_now(60)),
    )
    crash_and_restart(writer, "result")
    assert sorted(collect_tuples(bursts.read())) == [
        (1, minutes_from_now(0), minutes_from_now(220), 9, 2),
        (1, minutes_from_now(900), minutes_from_now(901), 3, 1),
        (2, minutes_from_now(0), minutes_from_now(60), 3, 1),
    ]


def test_follow_up_join_matches_late_rows_on_either_side(
    spark, inquiries, tmp_path, crash_and_restart
):
    favorites = FileStreamSource(
        spark, tmp_path / "saves", FAVORITES.name, FAVORITES.schema
    )
    writer, matches = track_follow_ups(
        favorites.stream, inquiries.stream, str(tmp_path / "out")
    )
    week_minutes = 7 * 24 * 60
    favorites.send(make_favorite(1, 1, 1, minutes_from_now(0)))
    inquiries.send(make_inquiry(20, 2, 1, minutes_from_now(week_minutes)))
    run_available_now(writer)
    inquiries.send(
        make_inquiry(10, 1, 1, minutes_from_now(week_minutes)),
        make_inquiry(11, 1, 1, minutes_from_now(week_minutes + 1)),
    )
    run_available_now(writer)
    favorites.send(make_favorite(2, 2, 1, minutes_from_now(0)))
    crash_and_restart(writer, "arrivals")
    assert sorted(collect_tuples(matches.read())) == [
        (1, 10, 1, 1, 60 * week_minutes),
        (2, 20, 2, 1, 60 * week_minutes),
    ]


@pytest.mark.parametrize("signal", ["bursts", "follow-ups"])
def test_very_late_row_reads_only_affected_week_partitions(
    spark, inquiries, tmp_path, monkeypatch, signal
):
    favorites = FileStreamSource(
        spark, tmp_path / "saves", FAVORITES.name, FAVORITES.schema
    )
    output = str(tmp_path / "out")
    if signal == "bursts":
        writer, _ = track_bursts(inquiries.stream, output)
    else:
        writer, _ = track_follow_ups(favorites.stream, inquiries.stream, output)
    inquiries.send(
        *[
            make_inquiry(n, inquiry_at=NOW - timedelta(weeks=n))
            for n in range(0, 53, 13)
        ]
    )
    run_available_now(writer)
    original_read, scanned_dfs = Table.read_filed, []

    def read_spy(*args, **kwargs):
        scanned_dfs.append(original_read(*args, **kwargs))
        return scanned_dfs[-1]

    monkeypatch.setattr(Table, "read_filed", read_spy)
    event_times = [NOW, NOW - timedelta(weeks=52), datetime(9999, 12, 31, 23, 59)]
    inquiries.send(
        *[make_inquiry(99, inquiry_at=event_time) for event_time in event_times]
    )
    run_available_now(writer)
    inquiry_log_dfs = [df for df in scanned_dfs if "inquiry_id" in df.columns]
    assert {
        n for df in inquiry_log_dfs for (n,) in collect_tuples(df.select("inquiry_id"))
    } - {99} == {0, 52}


def test_batch_reads_only_affected_week_partitions_of_bursts_table(
    inquiries, tmp_path, monkeypatch
):
    writer, bursts = track_bursts(inquiries.stream, str(tmp_path / "out"))
    week_minutes = 7 * 24 * 60
    short_burst_offsets = [
        -week_minutes * weeks_ago + minute
        for weeks_ago in (10, 20, 30)
        for minute in range(3)
    ]
    long_burst_offsets = list(range(0, 3 * week_minutes, 30))
    inquiries.send(
        *[
            make_inquiry(n, inquiry_at=minutes_from_now(minute))
            for n, minute in enumerate(short_burst_offsets + long_burst_offsets)
        ]
    )
    run_available_now(writer)
    original_read = Table.read_filed
    scanned_files = []

    def read_spy(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        scanned_files.extend(df.inputFiles() if table.path.endswith("result") else [])
        return df

    monkeypatch.setattr(Table, "read_filed", read_spy)
    inquiries.send(make_inquiry(-1, inquiry_at=minutes_from_now(3 * week_minutes)))
    run_available_now(writer)
    assert len(scanned_files) == 1
    earlier_bursts = [
        (1, minutes_from_now(start), minutes_from_now(start + 2), 3, 1)
        for start in sorted(short_burst_offsets[::3])
    ]
    assert sorted(collect_tuples(bursts.read())) == [
        *earlier_bursts,
        (
            1,
            minutes_from_now(0),
            minutes_from_now(3 * week_minutes),
            len(long_burst_offsets) + 1,
            1,
        ),
    ]


def test_streaming_compaction_preserves_rows_and_ledger(spark, tmp_path, as_if_large):
    store = Store(
        spark, write_tables(tmp_path / "store", favorites=[make_favorite(7, 1, 1)])
    )
    source = FileStreamSource(
        spark, tmp_path / "feed", FAVORITES.delivery, FAVORITES.delivery_schema
    )
    writer = build_load_writer(source.stream, store, FAVORITES, compact_every=2)
    for batch in ([(1, 1), (2, 2)], [(3, 2), (4, 3)], [(2, 2), (5, 3), (6, 4)]):
        source.send(
            *[offer(make_favorite(seq, 1, property_id)) for seq, property_id in batch]
        )
        run_available_now(writer)
    stored_df = store.read(FAVORITES)
    assert sorted(collect_tuples(stored_df, "favorite_id", "property_id")) == [
        (7, 1),
        (8, 2),
        (9, 3),
        (10, 4),
    ]
    assert len(stored_df.inputFiles()) == 2
    ledger_df = ledger_table(store, FAVORITES).read()
    assert sorted(collect_tuples(ledger_df, "seq")) == [(n,) for n in range(1, 7)]


def test_restart_does_not_duplicate_users(spark, tmp_path, crash_and_restart):
    store = Store(spark, write_tables(tmp_path / "store", users=[make_user(7, "ann")]))
    source = FileStreamSource(
        spark, tmp_path / "feed", USERS.delivery, USERS.delivery_schema
    )
    source.send(
        offer(make_user(1, "Änn")), offer(make_user(2, "bo")), offer(make_user(3, "BO"))
    )
    crash_and_restart(build_load_writer(source.stream, store, USERS), "ledger")
    assert sorted(collect_tuples(store.read(USERS), "user_id", "username")) == [
        (7, "ann"),
        (8, "bo"),
    ]


def test_restart_does_not_double_count_city_listings(
    spark, tmp_path, crash_and_restart
):
    source = FileStreamSource(spark, tmp_path / "feed", LISTINGS.name, LISTINGS.schema)
    writer, cities = track_city_sizes(source.stream, str(tmp_path / "out"))
    source.send(make_listing(1, city="Pärnu"), make_listing(2, city="PARNU "))
    crash_and_restart(writer, "result")
    assert collect_tuples(cities.read(), "city_key", "listing_count") == [("PARNU", 2)]


def test_compaction_keeps_only_current_rows(spark, tmp_path):
    def create_df(start, stop, value):
        return spark.range(start, stop, 1, 1).selectExpr("id", f"'{value}' AS value")

    table = KeyedTable(
        spark, str(tmp_path), create_df(0, 0, "").schema, ["id"], compact_every=2
    )
    table.merge(create_df(0, 3, "old"))
    table.merge(create_df(2, 4, "new"), replaced=create_df(1, 3, "old"))
    assert sorted(collect_tuples(table.read())) == [(0, "old"), (2, "new"), (3, "new")]
    assert len(read_published_rows(spark, str(tmp_path))) == 3
    table.merge(create_df(3, 4, "newer"))
    assert sorted(collect_tuples(table.read())) == [
        (0, "old"),
        (2, "new"),
        (3, "newer"),
    ]
    assert [
        commit.number for commit in Table(spark, str(tmp_path)).history().commits
    ] == [5]
