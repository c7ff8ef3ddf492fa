"""End-to-end CLI tests, from seeding a store to clearing it."""

from __future__ import annotations

import pytest

from gablework import cli
from gablework.schema import INQUIRIES
from gablework.sources.store import Store
from tests.support import (
    make_listing,
    read_published_rows,
    read_stored_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_seed_query_and_clear(spark, tmp_path):
    store_root = str(tmp_path / "store")
    output_path = str(tmp_path / "saved")
    count_args = [
        "sql",
        store_root,
        "SELECT count(*) AS n FROM favorites",
        "--save",
        output_path,
    ]
    assert (
        cli.main(["seed", store_root, "--listings", "40", "--profile", "proportional"])
        == 0
    )
    assert cli.main(count_args) == 0 and read_published_rows(spark, output_path) == [
        {"n": 20}
    ]
    assert cli.main(["clear", store_root]) == 0
    assert cli.main(count_args) == 0 and read_published_rows(spark, output_path) == [
        {"n": 0}
    ]


def test_run_executes_job_and_failed_audit_exits_nonzero(tmp_path, capsys):
    export_dir = write_tables(tmp_path, listings=[make_listing(41)])
    assert cli.main(["run", export_dir, "cheapest_listings"]) == 0
    assert cli.main(["audit", export_dir]) == 1
    stdout = capsys.readouterr().out
    assert "41 Oak" in stdout and "reference:owner_id" in stdout


def test_seed_archive_and_compact_partitioned_store(spark, tmp_path, capsys):
    store_root = str(tmp_path / "store")
    archive_root = str(tmp_path / "archive")
    for command, *args in (
        ["create"],
        ["partition"],
        ["seed", "--listings", "200", "--now", "2024-01-01"],
        ["archive", archive_root, "2023-10-01"],
        ["superseded"],
        ["compact"],
    ):
        assert cli.main([command, store_root, *args]) == 0
    assert "/inquiries/00000003-append.inquiry_at.month-" in capsys.readouterr().out
    months = {
        folder.partition
        for folder in Store(spark, store_root).table(INQUIRIES).folders()
    }
    assert months == {"202310", "202311", "202312"}
    assert (
        len(
            read_stored_rows(spark, store_root, INQUIRIES)
            + read_stored_rows(spark, archive_root, INQUIRIES)
        )
        == 200
    )
