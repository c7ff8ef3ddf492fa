"""Helpers for building small corpora with edge cases. All text here is synthetic test data."""

from __future__ import annotations

import random
import re
import struct

import pyarrow as pa
from pyspark.sql import DataFrame

Row = tuple[int | None, str | None]

_SYLLABLES = ["ka", "lo", "mé", "nu", "pi", "ra", "sö", "ti", "vu", "ße"]
_FUNCTION_WORDS = ["the", "of", "and", "to", "in"]
# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "kept score shard words lines ids digest text_hash document id group _piece".split()
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentence-like text with occasional line breaks."""

    def generate_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).rstrip()


def edge_case_rows() -> list[Row]:
    """Return edge-case documents.

    Covers null, empty, blank and very long texts; null, negative and duplicate ids; and
    duplicate rows.
    """
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, generate_text(rng, 60_000)),
        (5, "x" * 70_000),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, generate_text(rng, 70)),
        (7, duplicate_text.upper()),
        (None, duplicate_text),
        (None, generate_text(rng, 60)),
        (None, None),
        (-1, "One"),
        (-(2**63), "one"),
        (
            2**63 - 1,
            "It's é İ ΟΔΟΣ 12,5  a  b  c\n\n 漢字 🙂<|endoftext|>x \x00\x1c'll.",
        ),
    ]


def create_documents_df(spark, rows: list[Row], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def unpack_ids(packed_ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed_ids)]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
