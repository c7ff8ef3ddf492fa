"""Tests that WARC archives round-trip all pages, follow the standard and support random access."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections import Counter
from email.parser import BytesHeaderParser
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from gablework.llm import jobs, warc
from gablework.llm.bundles import BundleReader
from gablework.llm.warc import (
    fetch_pages,
    fetch_records,
    read_index,
    read_pages,
    read_records,
    resolve_revisits,
    write_archive,
)
from gablework.llm.warc_records import parse_record
from tests.llm.support import create_documents_df, edge_case_rows
from tests.support import NOW, collect_dicts, collect_tuples

# Synthetic page content that mimics the boundary between two WARC records.
FORGED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    *edge_case_rows(),
    *((n, f"<p>{hashlib.sha512(bytes(n)).hexdigest()}</p>") for n in range(100, 400)),
    *((n, FORGED_WARC_RECORD) for n in range(400, 600)),
    *[(8, "tiny")] * 3,
]


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def create_pages_df(spark, rows):
    url_expr = r"CASE WHEN doc_id = 7 THEN 'http://a.example/ä b\r\nX: y' WHEN doc_id > 2 THEN "
    url_expr += "concat('http://a.example/?q=%20&n=', doc_id) END AS url"
    conflicting_cols = [
        f"'x' AS {name}"
        for name in ("payload", "record_id", "original", "copy", "sha256")
    ]
    return create_documents_df(spark, rows).selectExpr(
        "doc_id AS page_id", url_expr, "text AS html", *conflicting_cols
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("warc") / "an archive")
    write_archive(
        create_pages_df(spark, PAGES),
        path,
        NOW,
        5,
        frame_bytes=3_000,
        bundle_bytes=8_000,
    )
    return path


@pytest.fixture
def as_if_remote(monkeypatch):
    """Simulate a remote archive that only Spark can open."""
    monkeypatch.setattr(warc, "_mounted", lambda spark, path: None)


@pytest.fixture
def no_whole_files(spark):
    """Limit the binaryFile size so that Spark fails if it reads an entire bundle."""
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1")
    yield
    spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def list_bundle_files(archive: str) -> list[Path]:
    return sorted(
        file for file in Path(archive).glob("bundles/part-*") if file.stat().st_size
    )


def test_archive_job_matches_reference_payload_deduplication(
    spark, corpus_dir, tmp_path, as_if_large
):
    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    pages += [pages[n % 4] | {"page_id": n} for n in (*range(-200, 0), 1000, 1001)]
    pages += [
        {"page_id": 2000 + n, "url": None, "html": html}
        for n, html in enumerate(["", None])
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    max_page_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (n, len(payload), base32_sha1(payload))
        + (
            ("response", None)
            if max_page_ids[payload] == n
            else ("revisit", max_page_ids[payload])
        )
        for n, payload in sorted(payloads.items())
    ]
    assert sorted(collect_tuples(jobs.archived_pages(spark, str(tmp_path)))) == expected


def test_round_trips_all_rows_and_deduplicates_only_large_payloads(spark, archive):
    actual = collect_tuples(read_pages(spark, archive))
    assert Counter((n, html) for n, _, html in actual) == Counter(
        (n, t or "") for n, t in PAGES
    )
    urls = {n: url for n, url, _ in actual}
    assert (urls[1], urls[3]) == (None, "http://a.example/?q=%20&n=3")
    assert urls[7] == "http://a.example/%C3%A4%20b%0D%0AX:%20y"
    records = collect_dicts(read_records(spark, archive))
    assert len({uuid.UUID(record["record_id"]) for record in records}) == len(PAGES)
    revisit_counts = Counter(
        r["page_id"] for r in records if r["record_type"] == "revisit"
    )
    assert revisit_counts == Counter([6, None, *range(400, 599)])


def test_bundles_decompress_to_valid_warc_with_standard_decoder(archive):
    headers = []
    for file in list_bundle_files(archive):
        decoder = zstandard.ZstdDecompressor()
        remaining = decoder.stream_reader(
            file.read_bytes(), read_across_frames=True
        ).read()
        while remaining:
            raw_header, _, remaining = remaining.removeprefix(
                b"WARC/1.1\r\n"
            ).partition(b"\r\n\r\n")
            headers.append(fields := BytesHeaderParser().parsebytes(raw_header))
            length = int(fields["Content-Length"])
            http_header, _, payload = remaining[:length].partition(b"\r\n\r\n")
            assert (
                http_header.startswith(b"HTTP/1.1 200 OK\r\n")
                and remaining[length:][:4] == b"\r\n\r\n"
            )
            if fields["WARC-Type"] == "response":
                assert fields["WARC-Payload-Digest"] == f"sha1:{base32_sha1(payload)}"
            else:
                assert not payload and fields["WARC-Profile"].endswith(
                    "identical-payload-digest"
                )
            remaining = remaining[length + 4 :]
    assert len(headers) == len(PAGES) and {h["WARC-Date"] for h in headers} == {
        "2024-02-15T12:00:00Z"
    }
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    assert {header["WARC-Refers-To"] for header in headers} - {None} < response_ids


def test_index_and_seek_tables_locate_every_record(spark, archive):
    frames = {}
    for file in list_bundle_files(archive):
        data, start = file.read_bytes(), 0
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        seek_table = data[-17 - 8 * n_frames : -9]
        (frame_magic, size), *entries = struct.iter_unpack("<II", seek_table)
        assert (frame_magic, size, flags, magic) == (
            0x184D2A5E,
            8 * n_frames + 9,
            0,
            0x8F92EAB1,
        )
        for frame_index, (compressed_size, decompressed_size) in enumerate(entries):
            if decompressed_size:
                frames[file.name, frame_index] = zstandard.decompress(
                    data[start : start + compressed_size]
                )
                assert len(frames[file.name, frame_index]) == decompressed_size
            start += compressed_size
        assert start + len(seek_table) + 9 == len(data)
    index = collect_dicts(read_index(spark, archive))
    assert (
        len(index)
        == len(PAGES)
        > 3 * len(frames)
        > 9 * len(list_bundle_files(archive))
        > 40
    )
    for entry in index:
        record = frames[entry["bundle"], entry["frame"]][entry["offset"] :][
            : entry["length"]
        ]
        assert parse_record(record)["record_id"] == entry["record_id"]


def test_record_fetch_reads_only_the_containing_frame(spark, archive, as_if_remote):
    page_ids_df = spark.createDataFrame(
        [(123,), (123,), (9999,), (None,)], "page_id bigint"
    )
    fetched_df = fetch_records(page_ids_df, archive)
    assert collect_tuples(fetched_df, "page_id", "payload") == [
        (123, dict(PAGES)[123].encode())
    ]
    assert collect_tuples(fetch_records(page_ids_df.limit(0), archive)) == []
    (entry,) = collect_dicts(read_index(spark, archive).filter("page_id = 123"))
    assert [f.split("/")[-1] for f in fetched_df.inputFiles() if "/bundles/" in f] == [
        entry["bundle"]
    ]

    class ByteCountingFile(io.FileIO):
        n_bytes = 0

        def read(self, size: int) -> bytes:
            self.n_bytes += size
            return super().read(size)

    with ByteCountingFile(Path(archive, "bundles", entry["bundle"])) as file:
        location = (entry["frame"], entry["offset"], entry["length"])
        assert [
            parse_record(r)["page_id"] for r in BundleReader(file).records([location])
        ] == [123]
        assert file.n_bytes < 1500 < file.seek(0, io.SEEK_END)


@pytest.mark.parametrize(
    "ids", [(), (123, 123, 9999, None), (6, 8, 400, 401), (400, 599)]
)
def test_fetch_pages_uses_random_access_and_resolves_revisits(
    spark, archive, no_whole_files, ids
):
    page_ids_df = spark.createDataFrame([(n,) for n in ids], "page_id bigint")
    expected = Counter(
        (n, html or "") for n, html in PAGES if n is not None and n in ids
    )
    assert (
        Counter(collect_tuples(fetch_pages(page_ids_df, archive), "page_id", "html"))
        == expected
    )


def test_remote_fetch_uses_provided_filesystem_for_random_access(
    spark, archive, as_if_remote, no_whole_files
):
    page_ids_df = spark.range(100, 400, 7).toDF("page_id")
    fetched_df = fetch_records(
        page_ids_df, archive, SubTreeFileSystem(archive, LocalFileSystem())
    )
    expected = [(n, dict(PAGES)[n].encode()) for n in range(100, 400, 7)]
    assert sorted(collect_tuples(fetched_df, "page_id", "payload")) == expected


def test_corrupt_or_missing_data_raises(spark, archive):
    data = list_bundle_files(archive)[0].read_bytes()
    locations = [entry[-3:] for entry in BundleReader(io.BytesIO(data)).directory()]
    # The bundles and records below are corrupted deliberately.
    for truncated in (data[:-1], data[:4]):
        with pytest.raises(ValueError, match="cut off"):
            BundleReader(io.BytesIO(truncated))
    with pytest.raises(zstandard.ZstdError):
        list(
            BundleReader(
                io.BytesIO(data[:99] + bytes([data[99] ^ 1]) + data[100:])
            ).records(locations)
        )
    record = next(
        r for r in BundleReader(io.BytesIO(data)).records(locations) if b"<p>" in r
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"<p>", b"<b>"))
    with pytest.raises(Exception, match="response to revisit urn:uuid:.* is missing"):
        resolve_revisits(
            read_records(spark, archive).filter("page_id <> 599")
        ).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(create_pages_df(spark, []), path := str(tmp_path / "empty"), NOW)
    assert (
        collect_tuples(read_pages(spark, path))
        == collect_tuples(read_index(spark, path))
        == []
    )
