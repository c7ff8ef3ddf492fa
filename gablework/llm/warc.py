"""Read and write web pages as deduplicated WARC archives in seekable Zstandard bundles.

An archive is a directory. ``bundles`` contains its files, each a valid ``.warc.zst``, and ``index``
is a table that maps each record id to its bundle, frame and offset within that frame. The index is
built from the written bundles, so it reflects what was actually stored.

Duplicate detection and revisit records need only the payload digests. All other pages are packed
by the tasks that scan them, so payloads are never shuffled. File I/O uses Spark's own writer and
reader, so it works on any file system and retried tasks leave no orphaned files.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gablework.llm.arrays import release_memory
from gablework.llm.bundles import SEEKABLE_MAGIC, BundleReader, pack_bundles
from gablework.llm.corpus import number_duplicate_rows
from gablework.llm.warc_records import format_record, parse_record
from gablework.operators.frames import row_digest, aggregate_by, union_all
from gablework.operators.matching import anti_join, semi_join
from gablework.operators.skew import lookup_join
from gablework.sources import files
from gablework.sources.scratch import materialize, releasing_shuffles, scratch_scope

# Fetching a record decompresses about FRAME_BYTES. A task holds one bundle (BUNDLE_BYTES) at a time.
FRAME_BYTES, BUNDLE_BYTES = 2**18, 2**24

# Spark's text writer appends a separator to each row. The format's last three bytes are valid UTF-8,
# so using them as the separator, with one bundle per row and one row per file, writes valid bundles.
_MAGIC_SUFFIX = SEEKABLE_MAGIC.to_bytes(4, "little")[1:]
_INDEX_SCHEMA = "bundle string, record_id string, page_id bigint, frame int, offset bigint, length bigint"
_RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, payload_digest string,"
    " original_id string, payload binary"
)
_PAGE_COLUMNS = ("page_id", "url", "string(payload) AS html")
_ROWS_PER_BATCH = 256


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory at ``path``.

    The payload is the full HTML in UTF-8, or empty if null. Among rows with an identical payload of
    at least ``min_revisit_bytes``, the one with the largest id becomes the response and the rest
    become revisits. Null ids rank lowest and ties are broken by URL. Duplicate rows each get a
    record with a unique id. Invalid URI characters are percent-encoded, and empty URLs become null.
    Other columns are ignored, and empty input gives an empty archive. A naive ``captured_at`` is
    treated as UTC.
    """
    spark = pages.sparkSession
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    warc_date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            ((p["record_id"], p["page_id"]), format_record(p, warc_date))
            for p in _rows(batches)
        )
        for bundle in pack_bundles(records, frame_bytes, bundle_bytes):
            yield pa.record_batch({"bundle": [bundle.removesuffix(_MAGIC_SUFFIX)]})

    rows = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    with releasing_shuffles(spark), scratch_scope(spark):
        parts = [
            _with_record_ids(part, warc_date)
            for part in number_duplicate_rows(rows, "page_id")
        ]
        revisits = materialize(_find_revisits(union_all(parts), min_revisit_bytes))
        responses = [
            anti_join(part.drop("sha256"), revisits, ["record_id"]) for part in parts
        ]
        bundles = union_all([*responses, revisits]).mapInArrow(
            pack_partition, "bundle binary"
        )
        writer = bundles.selectExpr("string(bundle)").write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(
            f"{path}/bundles", compression="none", lineSep=_MAGIC_SUFFIX.decode()
        )
    _read_bundle_directories(spark, path).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, bundle, frame, offset and length."""
    return spark.read.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records in an archive, validating their lengths and digests.

    The columns are ``record_id``, ``page_id``, ``url``, ``record_type`` and ``payload_digest``
    (Base32-encoded SHA-1), plus ``original_id`` for revisits and ``payload`` for responses.
    """
    return _unpack_records(_read_bundles(spark, [f"{path}/bundles"]), _open_in_memory)


def fetch_records(
    wanted: DataFrame, path: str, archive_fs: FileSystem | None = None
) -> DataFrame:
    """Like ``read_records``, but only for the ``record_id`` or ``page_id`` values in ``wanted``.

    Only matching bundles are opened and matching frames decompressed. Unknown and null ids are
    ignored.

    If the archive is on a mounted disk or ``archive_fs`` is given (a ``SubTreeFileSystem`` rooted
    at the archive), tasks seek to and read only the footers and frames they need. Otherwise the
    matching bundles are read in full, because Spark's reader can't seek.
    """
    spark = wanted.sparkSession
    entries = semi_join(read_index(spark, path), wanted, wanted.columns)
    locations_expr = "collect_list(array(frame, offset, length)) AS places"
    if archive_fs := archive_fs or _mounted(spark, path):
        # Each small index entry expands to a whole frame, so Spark must not coalesce by size.
        repartitioned = entries.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "bundle"
        )
        locations = aggregate_by(repartitioned, ["bundle"], locations_expr)
        return _unpack_records(
            locations,
            lambda row: archive_fs.open_input_file(f"bundles/{row['bundle']}"),
        )

    locations = materialize(aggregate_by(entries, ["bundle"], locations_expr))
    # Safe to collect: one name per file, and Spark keeps a file listing on the driver anyway.
    bundle_paths = [
        f"{path}/bundles/{row.bundle}" for row in locations.select("bundle").collect()
    ]
    return _unpack_records(
        _read_bundles(spark, bundle_paths).join(locations, "bundle"), _open_in_memory
    )


def fetch_pages(
    wanted: DataFrame, path: str, archive_fs: FileSystem | None = None
) -> DataFrame:
    """Like ``read_pages``, but only for the records that ``fetch_records`` returns.

    Each response is fetched once, no matter how many revisits refer to it.
    """
    requested = materialize(fetch_records(wanted, path, archive_fs))
    original_ids = requested.selectExpr("original_id AS record_id").dropna().distinct()
    originals = fetch_records(
        anti_join(original_ids, requested, ["record_id"]), path, archive_fs
    )
    records = union_all([requested.selectExpr("*", "true AS is_asked"), originals])
    return resolve_revisits(records).where("is_asked").selectExpr(*_PAGE_COLUMNS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response's ``payload`` columns and page id (as ``refers_to``).

    ``records`` comes from ``read_records``, with any required payload data in columns prefixed
    with ``payload``. The job fails if a revisit's response is missing or has a different digest.
    """
    records = materialize(records)
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    payload_columns.remove("payload_digest")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    join_keys = ["original_id", "payload_digest"]
    lookup_exprs = [
        "record_id AS original_id",
        "payload_digest",
        "page_id AS refers_to",
        "true AS found",
    ]
    originals = responses.selectExpr(*lookup_exprs, *payload_columns)
    resolved = lookup_join(
        revisits,
        materialize(semi_join(originals, revisits, join_keys)),
        join_keys,
        "left",
    )
    error_expr = (
        "raise_error(concat('The response to revisit ', record_id, ' is missing.'))"
    )
    resolved = resolved.where(f"coalesce(found, {error_expr})").drop("found")
    return union_all([responses, resolved]).drop("original_id")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``page_id``, ``url`` and ``html`` of every record, including revisits."""
    return resolve_revisits(read_records(spark, path)).selectExpr(*_PAGE_COLUMNS)


def _with_record_ids(rows: DataFrame, warc_date: str) -> DataFrame:
    """Add ``record_id``, a deterministic version 8 UUID derived from the record's content."""
    digest_inputs = ["page_id", "url", "sha256", "copy", f"'{warc_date}'"]
    uuid_regex_args = (
        "'(.{8})(.{4}).(.{3}).(.{3})(.{12}).*', 'urn:uuid:$1-$2-8$3-a$4-$5'"
    )
    record_id_expr = f"regexp_replace(lower(hex({row_digest(digest_inputs)})), {uuid_regex_args}) AS record_id"
    hashed = rows.selectExpr("*", "sha2(payload, 256) AS sha256")
    return hashed.selectExpr("* EXCEPT (copy)", record_id_expr)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages that duplicate another page's payload, each with its ``original``.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    entries = materialize(
        pages.where(f"length(payload) >= {min_bytes:d}").selectExpr(
            "* EXCEPT (payload)",
            "length(payload) AS n_bytes",
            "unhex(sha1(payload)) AS sha1",
        )
    )
    original_expr = "max(struct(page_id, url, record_id)) AS original"
    duplicate_groups = aggregate_by(
        entries, ["sha256"], original_expr, "count(*) AS copies"
    ).where("copies > 1")
    duplicates = lookup_join(
        entries, materialize(duplicate_groups.drop("copies")), ["sha256"]
    )
    return duplicates.where("record_id <> original.record_id").drop("sha256")


def _read_bundles(spark: SparkSession, paths: list[str]) -> DataFrame:
    bundle_files = spark.read.format("binaryFile").load(paths)
    return bundle_files.selectExpr(
        "substring_index(path, '/', -1) AS bundle", "content"
    )


def _mounted(spark: SparkSession, path: str) -> FileSystem | None:
    """Return a file system rooted at ``path`` if Spark resolves it as local, otherwise None."""
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() != "file":
        return None
    return SubTreeFileSystem(uri.getPath(), LocalFileSystem())


def _open_in_memory(row: dict) -> BinaryIO:
    return io.BytesIO(row["content"])


def _read_bundle_directories(spark: SparkSession, path: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def list_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches, at_once=1):
            entries = BundleReader(_open_in_memory(row)).directory()
            yield pa.record_batch(
                [[row["bundle"]] * len(entries), *zip(*entries)], schema=schema
            )

    return _read_bundles(spark, [f"{path}/bundles"]).mapInArrow(
        list_records, _INDEX_SCHEMA
    )


def _unpack_records(
    bundles: DataFrame, open_bundle: Callable[[dict], BinaryIO]
) -> DataFrame:
    """Read the records at each bundle's ``places``, or all records if that column is absent."""
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches, at_once=1):
            with open_bundle(row) as file:
                reader = BundleReader(file)
                locations = row.get("places") or [
                    entry[-3:] for entry in reader.directory()
                ]
                for records in batched(
                    map(parse_record, reader.records(locations)), _ROWS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(list(records), schema)

    return bundles.mapInArrow(unpack_partition, _RECORD_SCHEMA)


def _rows(
    batches: Iterable[pa.RecordBatch], at_once: int = _ROWS_PER_BATCH
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch.slice(start, at_once).to_pylist()
    release_memory()
