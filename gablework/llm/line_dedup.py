"""Cross-document line deduplication using only DataFrame operations.

Each line is normalized and reduced to a 128-bit hash. The hashes are range-partitioned and sorted
by document and position, so a single pass over a partition sees each key's first occurrence before
its duplicates. The result is a compressed keep bitmap per document; line text is never shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from gablework.functions.text import literal
from gablework.llm.corpus import TEXT_HASH, WHITE_SPACE, select_id_and_text
from gablework.operators.frames import aggregate_by
from gablework.operators.sizing import get_shuffle_partitions
from gablework.operators.skew import HotKeys, lookup_join
from gablework.sources.scratch import materialize, materialize_and_cleanup

MIN_KEY_CHARS = 10

# Minimum number of rows per split when salting a hot key.
_MIN_PIECE = 200
_LINES = r"split(text, '\n')"
_DOC_SORT_KEY = "struct(doc_id IS NULL AS is_null, coalesce(doc_id, 0L) AS id) AS owner"


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with lines to drop.

    The deduplication key is the trimmed line with ASCII letters lowercased. Lines whose key has at
    least ``min_chars`` characters are kept only in the lowest-id document containing that key,
    including any repeats within it. Rows that share an id are treated as one document, as are all
    rows with a null id, which sort last.

    A bitmap stores one bit per line in 64-bit words. All-ones words are omitted, as are bitmaps
    with no remaining words. ``keep`` lists the rest in order, as a ``word`` index and its ``bits``.
    """

    def build() -> DataFrame:
        duplicates = _find_duplicate_occurrences(
            materialize(_extract_line_occurrences(docs, min_chars))
        )
        bitmap_words = aggregate_by(
            duplicates,
            ["doc_id", "text_hash", "int(position div 64) AS word"],
            "~bit_or(shiftleft(1L, position % 64)) AS bits",
        )
        keep_expr = "sort_array(collect_list(struct(word, bits))) AS keep"
        return aggregate_by(bitmap_words, ["doc_id", "text_hash"], keep_expr)

    return materialize_and_cleanup(docs.sparkSession, build)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, the filtered ``text``, ``n_lines`` and ``n_dropped`` for every row."""
    keyed_docs = select_id_and_text(docs).selectExpr(
        "*", _DOC_SORT_KEY, f"{TEXT_HASH} AS text_hash"
    )
    bitmaps = bitmaps.selectExpr(_DOC_SORT_KEY, "text_hash", "keep")
    docs_with_bitmaps = lookup_join(keyed_docs, bitmaps, ["owner", "text_hash"], "left")
    # Each stored word covers its own lines and those of the omitted words directly before it.
    range_start_expr = "coalesce(get(keep, at - 1).word + 1, 0) * 64"
    filtered_lines_expr = f"""
        transform(keep, (mask, at) -> transform(
            filter(
                sequence({range_start_expr}, least(mask.word * 64 + 63, size(lines) - 1)),
                i -> i div 64 < mask.word OR bit_get(mask.bits, i % 64) = 1),
            i -> lines[i]))"""
    trailing_lines_expr = (
        "slice(lines, (element_at(keep, -1).word + 1) * 64 + 1, size(lines))"
    )
    return (
        docs_with_bitmaps.selectExpr("doc_id", "keep", f"{_LINES} AS lines")
        .selectExpr(
            "doc_id",
            "bigint(size(lines)) AS n_lines",
            f"IF(keep IS NULL, lines, concat(flatten({filtered_lines_expr}), {trailing_lines_expr})) AS lines",
        )
        .selectExpr(
            "doc_id",
            r"array_join(lines, '\n') AS text",
            "n_lines",
            "n_lines - size(lines) AS n_dropped",
        )
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Deduplicate lines across documents by applying the result of ``build_keep_bitmaps``.

    Returns one row per input row, including duplicates; empty input gives empty output. Null or
    empty text counts as one empty line, and text becomes empty if all its lines are dropped. There
    is no limit on text length.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def _extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    trimmed_lines_expr = (
        f"transform({_LINES}, line -> btrim(line, {literal(WHITE_SPACE)}))"
    )
    lines = (
        select_id_and_text(docs)
        .selectExpr("*", f"{TEXT_HASH} AS text_hash")
        .selectExpr(
            "doc_id",
            "text_hash",
            f"posexplode({trimmed_lines_expr}) AS (position, line)",
        )
    )
    # ``lower`` is much faster but also changes non-ASCII letters, so use it only for ASCII lines.
    key_expr = (
        "IF(octet_length(line) = length(line), lower(line),"
        f" translate(line, '{ascii_uppercase}', '{ascii_lowercase}'))"
    )
    return lines.filter(f"length(line) >= {min_chars}").selectExpr(
        f"unhex(left(sha2({key_expr}, 256), 32)) AS line_hash",
        "doc_id",
        "position",
        "text_hash",
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of each line outside the first document that contains it.

    Hot keys are salted across several range partitions to avoid skew. The first occurrence is
    replicated to every salt value so that each window sees the same first document.
    """
    rows_per_partition = occurrences.count() // get_shuffle_partitions(occurrences)
    hot_keys = HotKeys.of(
        occurrences, ["line_hash"], max(_MIN_PIECE, rows_per_partition // 2)
    )
    salted = hot_keys.deal(occurrences)
    if hot_keys:
        first_docs = aggregate_by(
            occurrences.filter(hot_keys.is_hot), ["line_hash"], "min(doc_id) AS doc_id"
        )
        salted = salted.unionByName(hot_keys.copy(first_docs), allowMissingColumns=True)
    first_doc_expr = f"""
        first(doc_id) OVER (
            PARTITION BY {", ".join(hot_keys.join_keys)} ORDER BY doc_id NULLS LAST, position
            ROWS UNBOUNDED PRECEDING) AS first_doc"""
    partitioned = salted.repartitionByRange(*hot_keys.join_keys)
    return partitioned.selectExpr("*", first_doc_expr).filter(
        "doc_id IS DISTINCT FROM first_doc"
    )
