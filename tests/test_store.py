"""Tests for stores and scratch space: commits are atomic and idempotent, and inputs are never deleted."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from gablework.plans.loading.appends import load_favorites_skip_duplicates
from gablework.plans.maintenance.lifecycle import create_and_import_tables
from gablework.schema import FAVORITES, INQUIRIES, TABLES, USERS
from gablework.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from gablework.sources.store import Store
from gablework.sources.table import Table
from tests.support import (
    NOW,
    make_favorite,
    make_inquiry,
    offer,
    collect_tuples,
    make_user,
    write_tables,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), spark.range(0).schema)


def ids(table: Table) -> list[int]:
    return sorted(n for (n,) in collect_tuples(table.read()))


def test_labelled_append_is_idempotent_until_reset(spark, table):
    for _ in range(2):
        table.append(spark.range(0, 2, 1, 1), "first")
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(0, 2, 1, 1), "first")
    assert ids(table) == [10, 11]
    table.reset()
    assert table.is_empty() and all(
        Path(path).exists() for path in table.superseded_paths()
    )
    table.append(spark.range(0, 2, 1, 1), "first")
    assert ids(table) == [0, 1] and len(table.superseded_paths()) == 2


def test_uncommitted_writes_are_not_visible(spark, table):
    table.append(spark.range(0, 3, 1, 1))
    with pytest.raises(Exception, match="stop"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id")
        )
    uncommitted_dir = Path(table.path, "00000002-replace-0123abcd")
    uncommitted_dir.mkdir()
    pq.write_table(spark.range(50).toArrow(), uncommitted_dir / "part-00000.parquet")
    assert ids(table) == [0, 1, 2]
    table.append(spark.range(3, 4, 1, 1))
    assert ids(table) == [0, 1, 2, 3]


def test_append_rejects_schema_mismatch_and_invalid_label(spark, table):
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(1).selectExpr("int(id) AS id"))
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="users"):
        Store(spark, str(tmp_path / "nowhere")).read(USERS)
    source = Store(spark, write_tables(tmp_path, users=[make_user(1)]))
    path = tmp_path / "users.parquet"
    pq.write_table(pq.read_table(path).drop_columns("email"), path)
    with pytest.raises(ValueError, match="email"):
        Store(spark, str(tmp_path / "store")).import_tables(source, [USERS])


@pytest.mark.runs("create_and_import_tables")
def test_create_and_import_tables_is_idempotent(spark, run, marketplace, tables):
    output = run("create_and_import_tables").output
    paths_before = sorted(Path(output).rglob("*"))
    create_and_import_tables(spark, marketplace, output)
    assert sorted(Path(output).rglob("*")) == paths_before
    assert collect_tuples(spark.sql("SELECT count(*) FROM favorites")) == [
        (len(tables["favorites"]),)
    ]


def test_truncated_store_is_not_reimported_and_ids_restart_at_one(spark, tmp_path):
    rows = {
        "favorites": [make_favorite(7)],
        "incoming_favorites": [offer(make_favorite(1))],
    }
    source = write_tables(tmp_path, **rows)
    output = str(tmp_path / "store")
    create_and_import_tables(spark, source, output)
    Store(spark, output).truncate_tables()
    assert set(
        collect_tuples(create_and_import_tables(spark, source, output), "row_count")
    ) == {(0,)}
    assert collect_tuples(
        load_favorites_skip_duplicates(spark, source, output), "favorite_id"
    ) == [(1,)]


def test_first_run_timestamp_is_persisted(spark, tmp_path, monkeypatch):
    store = Store(spark, write_tables(tmp_path))
    first_run_at = store.first_time(USERS, "seed")
    monkeypatch.setattr("gablework.sources.store.utc_now", lambda: NOW)
    assert (
        store.first_time(USERS, "seed")
        == first_run_at
        != store.first_time(USERS, "other")
        == NOW
    )


def test_truncate_stops_on_failure_and_completes_on_retry(spark, tmp_path, monkeypatch):
    rows = {
        "users": [make_user(7)],
        "favorites": [make_favorite(1)],
        "inquiries": [make_inquiry(1)],
    }
    store = Store(spark, write_tables(tmp_path, **rows))
    original_reset = Table.reset

    def fail_on_favorites(table: Table) -> None:
        if table.path.endswith(FAVORITES.name):
            raise OSError("disk full")
        original_reset(table)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "reset", fail_on_favorites)
        with pytest.raises(RuntimeError, match="table favorites"):
            store.truncate_tables()
    assert [store.next_id(spec) for spec in (INQUIRIES, FAVORITES, USERS)] == [1, 2, 8]
    store.truncate_tables()
    assert (
        all(store.table(spec).is_empty() for spec in TABLES)
        and store.next_id(USERS) == 1
    )
    assert (tmp_path / "users.parquet").exists()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (file_uri,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        path = Path(file_uri.removeprefix("file:"))
        assert (
            path.exists()
            and get_checkpoint_dir(spark).removeprefix("file:") in file_uri
        )
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
