"""Exact deduplication by tree-merging sorted digest runs, using only DataFrame operations.

Each text is reduced to an entry keyed by its SHA-256 digest. Entries are distributed evenly over a
power-of-two number of partitions, with the partition id in the ``holder`` column. Each partition
sorts and aggregates its entries into a run with one entry per distinct text. Runs are then shuffled
along a binomial tree: each round replaces one digit of the partition id with the corresponding
digit of the digest, and the target partition merges the partial runs it receives. Each digest range
thus has its own merge tree and root, which keeps the load balanced. However frequent a text is, a
merge receives it at most once per source partition.

At every level, entries with equal digests are merged only if their byte length and an independent
hash also match. The merge never shuffles the texts themselves; duplicates are compared byte for
byte at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gablework.llm.corpus import TEXT_HASH, select_id_and_text, deduplicate_by_group
from gablework.operators.frames import aggregate_by
from gablework.operators.matching import prefilter_by_keys
from gablework.operators.sizing import get_shuffle_partitions
from gablework.operators.skew import lookup_join
from gablework.sources.scratch import materialize

_DIGEST = "unhex(sha2(text, 256))"
_VERIFIED_DIGEST_COLUMNS = ["digest", "n_bytes", "text_hash"]
_PREFIX_BITS = 24


def mark_exact_copies(
    docs: DataFrame,
    keep_largest_id: bool = False,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Assign each row to a group of exact duplicates and flag the row to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` for
    every input row. Empty input produces empty output.

    Texts of any length match if their bytes are identical; null is treated as empty. Exactly one
    row per group is kept: the smallest id, or the largest with ``keep_largest_id``. Null ids rank
    last. Repeated rows all count toward the group size, but only one is kept.

    ``fan_in`` is the number of runs per merge and must be a power of two. ``compare_texts`` adds a
    second scan that fails the job on a hash collision rather than treat different texts as equal.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"fan_in must be a power of two from 2, not {fan_in}.")
    rank_expr = "~doc_id" if keep_largest_id else "doc_id"
    entries = materialize(
        select_id_and_text(docs).selectExpr(
            f"{_DIGEST} AS digest",
            "octet_length(text) AS n_bytes",
            f"{TEXT_HASH} AS text_hash",
            f"struct(doc_id IS NULL AS is_null, {rank_expr} AS rank,"
            " monotonically_increasing_id() AS address, doc_id) AS identifier",
        )
    )
    duplicates = materialize(
        _tree_aggregate(entries, fan_in).filter("copies > 1").drop("holder")
    )
    if compare_texts:
        _require_equal_texts(docs, duplicates)
    return lookup_join(
        entries, duplicates, _VERIFIED_DIGEST_COLUMNS, "left"
    ).selectExpr(
        "identifier.doc_id",
        "coalesce(smallest, identifier).doc_id AS keep_id",
        "coalesce(copies, 1L) AS group_size",
        "coalesce(smallest, identifier).address = identifier.address AS kept",
        "digest",
        "text_hash",
    )


def drop_exact_copies(docs: DataFrame, keep_largest_id: bool = False) -> DataFrame:
    """Drop the duplicates found by ``mark_exact_copies``, preserving all input columns."""
    return deduplicate_by_group(
        docs, mark_exact_copies(docs, keep_largest_id).filter("group_size > 1")
    )


def _tree_aggregate(entries: DataFrame, fan_in: int) -> DataFrame:
    """Return one row per distinct text with its ``smallest`` identifier and ``copies`` count."""
    n_bits = (get_shuffle_partitions(entries) - 1).bit_length()
    digest_prefix = f"int(conv(hex(substring(digest, 1, {_PREFIX_BITS // 8})), 16, 10))"
    root_partition = f"shiftright({digest_prefix}, {_PREFIX_BITS - n_bits})"

    def shuffle_and_merge(runs: DataFrame, partition_expr: str) -> DataFrame:
        routed = runs.selectExpr(
            f"int({partition_expr}) AS holder",
            *_VERIFIED_DIGEST_COLUMNS,
            "smallest",
            "copies",
        )
        keys = ["holder", *_VERIFIED_DIGEST_COLUMNS]
        shuffled = routed.repartitionById(2**n_bits, "holder").sortWithinPartitions(
            *keys
        )
        return aggregate_by(
            shuffled, keys, "min(smallest) AS smallest", "sum(copies) AS copies"
        )

    leaves = entries.selectExpr(
        *_VERIFIED_DIGEST_COLUMNS, "identifier AS smallest", "1L AS copies"
    )
    runs = shuffle_and_merge(leaves, f"pmod(xxhash64(smallest.address), {2**n_bits})")
    for shift in reversed(range(0, n_bits, fan_in.bit_length() - 1)):
        mask = (fan_in - 1) << shift
        runs = shuffle_and_merge(
            runs, f"(holder & ~{mask}) | ({root_partition} & {mask})"
        )
    return runs


def _require_equal_texts(docs: DataFrame, duplicates: DataFrame) -> None:
    """Raise if a group in ``duplicates`` contains different texts (a hash collision).

    Each task shuffles a text only once, regardless of how many copies it holds.
    """
    texts = select_id_and_text(docs).selectExpr("text", f"{TEXT_HASH} AS text_hash")
    distinct_texts = prefilter_by_keys(texts, duplicates, ["text_hash"]).distinct()
    if (
        not distinct_texts.groupBy(expr(_DIGEST), "text_hash")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise RuntimeError(
            "Two different texts have the same digest and the same hash."
        )
