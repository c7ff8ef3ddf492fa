"""Shared conventions and helpers for operators on document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.operators.frames import row_hash, aggregate_by
from gablework.operators.id_set import has_unique_non_null_ids
from gablework.operators.matching import anti_join, semi_join, split_by_match
from gablework.operators.skew import repeat_rows
from gablework.sources.scratch import materialize

# Treat null text as an empty string.
TEXT_OR_EMPTY = "coalesce(text, '')"
# Distinguishes different texts that have the same id or a null id.
TEXT_HASH = f"xxhash64({TEXT_OR_EMPTY})"
# Word delimiters: space and ASCII tab through carriage return.
WHITE_SPACE = " \t\n\v\f\r"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (cast to bigint) and ``text`` (null replaced by an empty string)."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_OR_EMPTY} AS text")


def total_text_bytes(docs: DataFrame, per_row: int = 0) -> int:
    """Return the total UTF-8 size of all texts, plus ``per_row`` bytes of overhead for each."""
    return (
        docs.selectExpr(f"sum(octet_length({TEXT_OR_EMPTY}) + {per_row}L)").collect()[
            0
        ][0]
        or 0
    )


def number_duplicate_rows(df: DataFrame, id_column: str = "doc_id") -> list[DataFrame]:
    """Add a 1-based ``copy`` number within each group of identical rows.

    Returns DataFrames that together contain every input row. Numbering lets duplicates be
    distributed across tasks. Duplicates are counted and then regenerated; unique rows aren't
    shuffled. If all ids are unique and non-null, only the id column is scanned and the list holds
    a single DataFrame.
    """
    if has_unique_non_null_ids(df, id_column):
        return [df.selectExpr("*", "1L AS copy")]
    hashed = df.selectExpr("*", f"{row_hash(df.columns)} AS row_hash")
    duplicate_hashes = hashed.groupBy("row_hash").count().filter("count > 1")
    duplicates, unique_rows = split_by_match(hashed, duplicate_hashes, ["row_hash"])
    duplicates = repeat_rows(
        aggregate_by(duplicates, df.columns, "count(*) AS copies"), "copies", "copy"
    )
    return [
        unique_rows.selectExpr(*df.columns, "1L AS copy"),
        duplicates.drop("copies"),
    ]


def deduplicate_by_group(docs: DataFrame, group_members: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per group, preserving all columns.

    ``group_members`` has ``doc_id``, ``text_hash`` and ``kept`` for rows in groups of two or more.
    If a ``kept`` row is itself duplicated, one copy is retained. Only ``kept`` rows are shuffled.
    """
    join_keys = ["has_id", "id", "text_hash"]
    id_exprs = ["doc_id IS NOT NULL AS has_id", "coalesce(bigint(doc_id), 0L) AS id"]
    keep_flags = materialize(
        aggregate_by(group_members, [*id_exprs, "text_hash"], "bool_or(kept) AS kept")
    )
    keyed_docs = docs.selectExpr(
        *id_exprs, f"{TEXT_HASH} AS text_hash", "struct(*) AS document"
    )
    ungrouped_docs = anti_join(keyed_docs, keep_flags, join_keys)
    canonical_docs = semi_join(keyed_docs, keep_flags.filter("kept"), join_keys)
    return ungrouped_docs.unionByName(canonical_docs.dropDuplicates(join_keys)).select(
        "document.*"
    )
