"""Semi and anti joins that avoid shuffling the rows being filtered.

Both techniques broadcast a table of 512-bit blocks, built with a single aggregation:

- In a *Bloom filter*, each key hashes to a block and sets one bit in each of its eight words
  (Putze, Sanders and Singler, WEA 2007). It is sized by key count and allows some false positives.
- In *row bitmaps*, each bit represents one row of one file. They are exact and have no size limit:
  only keys and row indexes are joined, and files are read in batches whose bitmaps fit a broadcast.

Join keys must have the same names and types on both sides. As in a join, null keys never match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.sizing import fits_broadcast, materialize_for_stats
from gablework.operators.skew import key_hash, lookup_join
from gablework.sources.scratch import materialize

# Maximum blocks per broadcast: 64 MB of bits, or a Bloom filter of 67 million keys.
MAX_BLOCKS = 2**20
# The false positive rate is 0.01% at the target bits per key, and 3% at the minimum.
BITS_PER_KEY, FEWEST_BITS_PER_KEY = 24, 8

_WORD_INDICES = range(8)
_BLOCK_BITS = 64 * len(_WORD_INDICES)
# Empty blocks take no space, so small filters can be oversized.
_MIN_BLOCKS = 2**12


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``wanted``, plus up to a few percent of the rest."""
    prefiltered = _apply_bloom_filter(rows, wanted, keys)
    return semi_join(rows, wanted, keys) if prefiltered is None else prefiltered


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose ``keys`` occur in ``wanted``.

    Rows scanned from Parquet with only filters and projections applied are never shuffled,
    regardless of key count. Other inputs are shuffled when the keys are too large to broadcast.
    """
    return _build_matcher(rows, wanted, keys)(True)


def anti_join(rows: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no match in ``excluded``, at the same cost as ``semi_join``."""
    return _build_matcher(rows, excluded, keys)(False)


def split_by_match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return the ``semi_join`` and ``anti_join`` results, matching the keys only once."""
    return list(map(_build_matcher(rows, other, keys), (True, False)))


def _build_matcher(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> Callable[[bool], DataFrame]:
    """Build a function that returns the matched rows for True and the unmatched rows for False."""

    def filter_by_join(keys_df: DataFrame, matched: bool) -> DataFrame:
        return lookup_join(rows, keys_df, keys, "semi" if matched else "anti").select(
            *rows.columns
        )

    other = materialize_for_stats(other.select(*keys).distinct())
    if fits_broadcast(other):
        # Without the hint, Spark may re-estimate the keys once decompressed and shuffle all rows.
        return partial(filter_by_join, broadcast(other))
    if set(rows.columns) == set(keys) or not _is_parquet_scan(rows):
        return partial(filter_by_join, other)

    metadata = rows.metadataColumn("_metadata")
    indexed = rows.withColumns(
        {"_file": xxhash64(metadata.file_path), "_row": metadata.row_index}
    )
    positions = indexed.select(*keys, "_file", "_row")
    prefiltered = _apply_bloom_filter(positions, other, keys)
    matches = lookup_join(
        materialize(positions if prefiltered is None else prefiltered),
        other,
        keys,
        "semi",
    )

    block_expr = f"_row DIV {_BLOCK_BITS} AS _block"
    bits = [
        f"IF(_row % {_BLOCK_BITS} DIV 64 = {word}, {_bit_mask('_row')}, 0L)"
        for word in _WORD_INDICES
    ]
    bitmaps = materialize(
        aggregate_by(matches, ["_file", block_expr], *_set_bits(bits))
    )
    batch_predicates = list(_file_batch_predicates(bitmaps))

    def read_batch(predicate: str, matched: bool) -> DataFrame:
        batch = indexed.filter(predicate).selectExpr("*", block_expr)
        joined = batch.join(
            broadcast(bitmaps.filter(predicate)), ["_file", "_block"], "left"
        )
        is_match = f"coalesce({_has_bits(bits)}, false)"
        return joined.filter(f"{is_match} = {matched}").select(*rows.columns)

    def filter_by_bitmaps(matched: bool) -> DataFrame:
        batches = [read_batch(predicate, matched) for predicate in batch_predicates]
        return batches[0] if len(batches) == 1 else union_all(map(materialize, batches))

    return filter_by_bitmaps


def _apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Apply a Bloom filter of the ``wanted`` keys, or return None if there are too many keys."""
    hash_expr = f"{key_hash(keys)} AS _hash"
    hashes = wanted.selectExpr(hash_expr)
    n_keys = hashes.selectExpr("approx_count_distinct(_hash)").collect()[0][0]
    if n_keys * FEWEST_BITS_PER_KEY > MAX_BLOCKS * _BLOCK_BITS:
        return None
    n_blocks = min(MAX_BLOCKS, max(_MIN_BLOCKS, n_keys * BITS_PER_KEY // _BLOCK_BITS))
    block_expr = f"pmod(xxhash64(_hash), {n_blocks}) AS _block"
    bits = [_bit_mask(f"shiftright(_hash, {6 * word})") for word in _WORD_INDICES]
    blocks = broadcast(aggregate_by(hashes, [block_expr], *_set_bits(bits)))
    probed = (
        rows.selectExpr("*", hash_expr)
        .selectExpr("*", block_expr)
        .join(blocks, "_block")
    )
    return probed.filter(_has_bits(bits)).select(*rows.columns)


def _bit_mask(number: str) -> str:
    return f"shiftleft(1L, int({number} & 63))"


def _set_bits(bits: Sequence[str]) -> list[str]:
    return [f"bit_or({bits[word]}) AS _word_{word}" for word in _WORD_INDICES]


def _has_bits(bits: Sequence[str]) -> str:
    return " AND ".join(f"({bits[word]} & ~_word_{word}) = 0" for word in _WORD_INDICES)


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Check whether the plan is a Parquet scan with only deterministic filters and projections."""
    plan = root = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_parquet = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return is_parquet and root.deterministic()


def _file_batch_predicates(bitmaps: DataFrame) -> Iterator[str]:
    """Yield predicates that split all files into batches whose bitmaps each fit one broadcast.

    Collects one count per file. Spark uses the predicates to prune its file listing.
    """
    lower_bound, n_blocks = "true", 0
    for file_hash, count in sorted(bitmaps.groupBy("_file").count().collect()):
        if n_blocks and n_blocks + count > MAX_BLOCKS:
            yield f"{lower_bound} AND _file < {file_hash}"
            lower_bound, n_blocks = f"_file >= {file_hash}", 0
        n_blocks += count
    yield lower_bound
