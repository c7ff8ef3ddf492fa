"""Tests for table round trips (text files, SQL dumps, relational database) and checksum change detection."""

from __future__ import annotations

import gzip
import os
import re
from pathlib import Path

import duckdb
import pytest
from gablework.plans.loading.ledger import OnError, build_ledger
from gablework.schema import FAVORITES, IMAGES, INQUIRIES, USERS
from gablework.sources.delimited import import_text
from gablework.sources.sql_dump import TABLE_OPTIONS, export_inserts
from gablework.sources.store import Store, read_table
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    counting_rows,
    make_favorite,
    collect_tuples,
    write_tables,
)

PARAMETRIZE_OTHER_TABLES = pytest.mark.parametrize(
    "spec", [USERS, IMAGES, FAVORITES, INQUIRIES], ids=str
)


@pytest.fixture(scope="module")
def oddities(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("oddities"), **EDGE_CASE_ROWS)


def read_lines(directory: Path) -> list[str]:
    files = sorted(directory.glob("part-*"))
    return [
        line.decode()
        for file in files
        for line in file.read_bytes().split(b"\n")
        if line
    ]


def read_dump_statements(dump_dir: Path) -> list[str]:
    """Read a dump's statements, stripping the charset options and AUTO_INCREMENT that DuckDB does not support."""
    _, *statements = [
        line for part in sorted(dump_dir.iterdir()) for line in read_lines(part)
    ]
    return [
        line.replace(TABLE_OPTIONS, "").replace("AUTO_INCREMENT", "")
        for line in statements
    ]


def test_malformed_records_are_reported(spark, tmp_path):
    # Synthetic, deliberately malformed records mapped to their expected errors (None if valid).
    records = {
        b"1\t2\turl\t3\t\\N": None,
        b"1\t2\turl": "3 fields, not 5",
        b"": "1 fields, not 5",
        b"1.5\t2\turl\t3\t": "bad img_id",
        b"1\t99999999999999999999\turl\t3\t": "bad property_id",
        b"1\t2\tur\\l\t3\t": "unknown escape",
        b"1\t2\t\xff\t3\t": "not UTF-8",
    }
    input_dir = tmp_path / "text"
    rejects_path = str(tmp_path / "rejects")
    input_dir.mkdir()
    (input_dir / "images.txt").write_bytes(b"\n".join(records))
    with pytest.raises(Exception, match="Unreadable record in .*images.txt"):
        import_text(spark, IMAGES, str(input_dir)).count()
    assert collect_tuples(import_text(spark, IMAGES, str(input_dir), rejects_path)) == [
        (1, 2, "url", 3, None)
    ]
    errors = [
        error
        for (error,) in collect_tuples(spark.read.parquet(rejects_path).select("fault"))
    ]
    assert errors == list(records.values())[1:]


def test_insert_statements_stay_near_size_limit(spark, marketplace, tmp_path):
    favorites_df = read_table(spark, marketplace, FAVORITES)
    export_inserts(favorites_df, FAVORITES, str(tmp_path / "out"), statement_bytes=5000)
    sizes = [len(line) for line in read_lines(tmp_path / "out")]
    assert len(sizes) > 10 and max(sizes) < 5200


def test_gzip_dump_matches_uncompressed_dump(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", favorites=[make_favorite(n, n, n) for n in range(500)]
    )
    favorites_df = read_table(spark, input_dir, FAVORITES)
    export_inserts(favorites_df, FAVORITES, str(tmp_path / "plain"))
    export_inserts(
        favorites_df, FAVORITES, str(tmp_path / "packed"), compression="gzip"
    )
    compressed = b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("packed/part-*"))
    )
    assert gzip.decompress(compressed).decode().splitlines() == read_lines(
        tmp_path / "plain"
    )


def test_ledger_shuffles_one_hash_per_row_when_ids_are_preserved(spark, tmp_path):
    incoming_df = spark.range(5000).selectExpr(
        "id AS seq",
        "0L AS batch_id",
        "id % 4998 AS user_id",
        "id % 4998 AS property_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS created_at",
    )
    store = Store(spark, write_tables(tmp_path))
    with counting_rows(spark) as row_counts:
        ledger_df = build_ledger(
            incoming_df, FAVORITES, store, store, OnError.SKIP_ROW, seq_is_id=True
        )
        actual = sorted(collect_tuples(ledger_df, "seq", "outcome", "row_id"))
    assert actual[:4998] == [(n, "loaded", n) for n in range(4998)]
    assert actual[4998:] == [(4998, "skipped", None), (4999, "skipped", None)]
    assert row_counts["shuffled"] < 5500
