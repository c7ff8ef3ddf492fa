"""Look up which unique key values already exist in a table.

A one-off load scans the table's key columns with a Bloom filter built from the source keys. To
avoid that scan in every micro-batch, streaming loads maintain a key index in a side table, sorted
by hash and stored in small Parquet pages. A small batch then reads one page per key per sorted run.

The index is only an optimization. It is labeled with the table version it covers: rows appended
after that version are scanned as usual, and the index is ignored once rows have been replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from gablework.functions.rules import comparison_keys
from gablework.functions.text import literal, literals
from gablework.operators.frames import alias_expressions, union_all
from gablework.operators.matching import prefilter_by_keys
from gablework.operators.sizing import MEGABYTE, estimate_size_bytes, fits_broadcast
from gablework.operators.skew import key_hash
from gablework.schema import TableSpec, UniqueKey
from gablework.sources.compaction import get_folder_stats, merge_folders
from gablework.sources.scratch import materialize
from gablework.sources.store import Store
from gablework.sources.table import Table

KEYS_PER_PAGE = 1_000
# Batches with more keys than this scan the full index. Only key hashes are collected to the driver.
MAX_PROBES = 4_000
# Compact the smaller sorted runs when the run count exceeds this limit.
MAX_RUNS = 16

_PAGE_BYTES = 16 * KEYS_PER_PAGE
_PROBES_PER_SCAN = 500
# Parquet pushdown checks IN lists of up to ten values individually, and longer ones only by min/max.
_MAX_IN_LIST_SIZE = 10
_FILE_OPTIONS = {
    "parquet.page.row.count.limit": KEYS_PER_PAGE,
    "parquet.block.size": 8 * MEGABYTE,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class UniqueKeyIndex:
    """Index of a table's existing values for one unique key, with text columns normalized."""

    store: Store
    spec: TableSpec
    key: UniqueKey

    def among(self, source_rows: DataFrame) -> DataFrame:
        """Return the distinct existing keys that match ``source_rows``, with possible false positives.

        If the table's keys are small enough to broadcast, all are returned. Otherwise, nearly all
        non-matching keys are filtered out during the scan, before any shuffle.
        """
        existing_keys = self.values_of(self.store.read(self.spec))
        source_keys = self.values_of(source_rows)
        if fits_broadcast(existing_keys):
            return existing_keys.distinct()
        if (unindexed_rows := self._not_yet_copied()) is None:
            candidates = [
                prefilter_by_keys(existing_keys, source_keys, self.key.columns)
            ]
        else:
            candidates = [self._probe(source_keys), self.values_of(unindexed_rows)]
            if not fits_broadcast(candidates[-1]):
                candidates[-1] = prefilter_by_keys(
                    candidates[-1], source_keys, self.key.columns
                )
        return materialize(union_all(candidates).distinct())

    def values_of(self, rows: DataFrame) -> DataFrame:
        """Select the key columns from stored or source ``rows``, normalized for comparison."""
        return rows.selectExpr(
            *alias_expressions(comparison_keys(self.spec, [self.key]))
        )

    def refresh(self) -> None:
        """Update the index to the current table version, unless the keys fit in a broadcast."""
        index_table = self.sorted_copy()
        rows = self.store.read(self.spec)
        label = str(self.store.table(self.spec).version())
        if index_table.last_label() == label or fits_broadcast(self.values_of(rows)):
            return
        if (unindexed_rows := self._not_yet_copied()) is None:
            index_table.replace(self._in_hash_order(rows), label)
        else:
            index_table.append(self._in_hash_order(unindexed_rows), label)
            _merge_small_runs(index_table)

    def sorted_copy(self) -> Table:
        key_fields = [self.spec.schema[name] for name in self.key.columns]
        schema = StructType([StructField("key_hash", LongType()), *key_fields])
        name = f"keys_{self.key.name}"
        return self.store.table(self.spec).side_table(name, schema, **_FILE_OPTIONS)

    def _not_yet_copied(self) -> DataFrame | None:
        """Return the rows not yet indexed, or None if the index is missing or invalidated."""
        version = self.sorted_copy().last_label()
        return self.store.table(self.spec).read_after(int(version)) if version else None

    def _in_hash_order(self, rows: DataFrame) -> DataFrame:
        distinct_keys = self.values_of(rows).distinct()
        return distinct_keys.selectExpr(
            f"{key_hash(self.key.columns)} AS key_hash", "*"
        ).sort("key_hash")

    def _probe(self, wanted: DataFrame) -> DataFrame:
        indexed_keys = self.sorted_copy().read()
        columns = self.key.columns
        probe_limit = min(MAX_PROBES, estimate_size_bytes(indexed_keys) // _PAGE_BYTES)
        hashes = (
            wanted.selectExpr(key_hash(columns))
            .distinct()
            .limit(probe_limit + 1)
            .collect()
        )
        if len(hashes) > probe_limit:
            return prefilter_by_keys(indexed_keys.select(*columns), wanted, columns)
        hash_batches = batched(sorted(row[0] for row in hashes), _PROBES_PER_SCAN)
        scans = [
            indexed_keys.filter(_build_hash_predicate(batch)) for batch in hash_batches
        ]
        return union_all([indexed_keys.limit(0), *scans]).select(*columns)


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a binary search predicate over sorted hashes that Parquet can use to skip pages."""
    if len(hashes) <= _MAX_IN_LIST_SIZE:
        return f"key_hash IN ({literals(hashes)})"
    mid = len(hashes) // 2
    pivot = literal(hashes[mid])
    left_expr = _build_hash_predicate(hashes[:mid])
    right_expr = _build_hash_predicate(hashes[mid:])
    return (
        f"(key_hash < {pivot} AND {left_expr} OR key_hash >= {pivot} AND {right_expr})"
    )


def _merge_small_runs(index_table: Table) -> None:
    """Compact the index when it has more than ``MAX_RUNS`` sorted runs.

    To limit write amplification, the largest run is excluded for as long as it is bigger than all
    the smaller runs combined.
    """
    if len(index_table.folders()) <= MAX_RUNS:
        return
    runs = sorted(get_folder_stats(index_table).items(), key=lambda run: run[1].n_bytes)
    while len(runs) > 2 and runs[-1][1].n_bytes > sum(
        stats.n_bytes for _, stats in runs[:-1]
    ):
        runs.pop()
    merge_folders(index_table, dict(runs))
