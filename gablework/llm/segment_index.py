"""Pigeonhole index for set similarity joins (Deng, Li, Wen and Feng, VLDB 2015).

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into its own
number of segments. A set is indexed by its subset in each segment, and by every variant of that
subset with one shingle removed (its 1-deletion neighborhood).

A set differs from any similar set of equal or smaller size in at most H shingles. It allocates a
budget of H + 1 across its segments, giving each 0, 1 or 2, so for any such match some segment must
differ by less than its allocation. An allocation of 1 probes for equal subsets, and 2 also probes
for subsets one deletion apart. The budget goes to the segments with the shortest posting lists,
which avoids most common passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gablework.llm.arrays import (
    lookup_sorted,
    splitmix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    positions,
    release_memory,
    find_run_starts,
)
from gablework.llm.parcels import PARCEL_SCHEMA, RecordPartitioner
from gablework.llm.shingles import shingle_hashes

# Target number of shingles per indexing batch.
BATCH_SHINGLES = 200_000

# Sets that share an empty subset are unrelated, and no pivot can prune their comparisons. Each one
# therefore costs more than the longest posting list of sets that share an actual shingle.
_EMPTY_SUBSET_COST = 2.0**32
_KEY_STATS_FIELDS = {"key": "<u8", "members": "<u8", "whole": "<u4", "cut": "<u4"}
_ENTRY_SCHEMA = (
    "list_id bigint, set_id bigint, size bigint, shared bigint, is_probe boolean"
)


@dataclass(frozen=True)
class Similarity:
    """A minimum Jaccard similarity, in ``percent``, over shingles of ``width`` words."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"{self} needs a width from 1 and a percentage from 1 to 100."
            )

    def holds(
        self, intersection_size: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return (100 + self.percent) * intersection_size >= self.percent * size_sum

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference from a similar set of equal or smaller size."""
        return 2 * sizes * (100 - self.percent) // (100 + self.percent)

    def band_tops(self) -> np.ndarray:
        """Return each band's maximum set size. Similar sets fall in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < 2**38:
            upper_bounds.append(
                int(upper_bounds[-1] * max(1.5, (100 / self.percent) ** 2)) + 1
            )
        return np.array(upper_bounds)


@dataclass(frozen=True)
class Signatures:
    """Signatures of sets in their home band, and in the next band if it may hold larger matches.

    Per segment: ``owner`` is the set's index, ``is_home`` flags its home band, and ``whole`` is the
    key of the full subset. Per shingle: ``segment`` is its segment's index, and ``cut`` is the key
    of that subset with the shingle deleted.
    """

    owner: np.ndarray
    is_home: np.ndarray
    whole: np.ndarray
    segment: np.ndarray
    cut: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, similarity: Similarity) -> Signatures:
        hashes, sizes = shingle_hashes(texts, similarity.width)
        upper_bounds = similarity.band_tops()
        home_band = np.searchsorted(upper_bounds, sizes)
        next_band_sets = np.flatnonzero(
            sizes * 100 // similarity.percent > upper_bounds[home_band]
        )
        set_idx = np.append(np.arange(len(sizes)), next_band_sets)
        bands = np.append(home_band, home_band[next_band_sets] + 1)

        n_segments = similarity.max_difference(upper_bounds[bands]) + 1
        shingles = hashes[positions(sizes_to_offsets(sizes)[set_idx], sizes[set_idx])]
        shingle_parent_idx = sizes_to_parent_indices(sizes[set_idx])
        local_segment = (shingles >> 33).astype(np.int64) * n_segments[
            shingle_parent_idx
        ] >> 31
        segment = sizes_to_offsets(n_segments)[shingle_parent_idx] + local_segment
        # A key is the hashed segment id plus its shingle hashes, so a deletion is a subtraction.
        subset_keys = splitmix64(positions(bands << 40, n_segments))
        np.add.at(subset_keys, segment, shingles)
        segment_parent_idx = sizes_to_parent_indices(n_segments)
        return cls(
            set_idx[segment_parent_idx],
            segment_parent_idx < len(sizes),
            subset_keys,
            segment,
            subset_keys[segment] - shingles,
        )


def build_index_entries(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the postings and probes (``is_probe``) for ``sets``, keyed by ``list_id``.

    ``sets`` must have ``set_id``, ``text``, ``size`` and ``shared``; entries carry all of these
    except ``text``. For any two similar sets, the larger probes a posting list containing the
    other; if they are the same size, both do. List lengths are counted across all sets. Lists that
    no other set could probe are pruned, and lists with identical members are merged.
    """
    n_batches = (
        sets.selectExpr("sum(size)").collect()[0][0] or 0
    ) // BATCH_SHINGLES + 1
    key_partitioner = RecordPartitioner(_KEY_STATS_FIELDS | {"batch": "<u4"}, n_batches)
    batch_partitioner = RecordPartitioner(_KEY_STATS_FIELDS, n_batches)

    def compute_partial_stats(batch_key: tuple, rows: pa.Table) -> pa.Table:
        signatures = Signatures.of(rows["text"].combine_chunks(), similarity)
        subset_member_ids = 2 * rows["set_id"].to_numpy()[signatures.owner]
        member_ids = np.append(
            subset_member_ids, subset_member_ids[signatures.segment] + 1
        )
        is_full_subset = np.arange(len(signatures.whole) + len(signatures.cut)) < len(
            signatures.whole
        )
        keys = np.append(signatures.whole, signatures.cut)
        key_idx, sums = _sum_by_key(
            keys,
            members=splitmix64(member_ids),
            whole=is_full_subset,
            cut=~is_full_subset,
        )
        # Leave singleton member ids unhashed so they compress well in the shuffle.
        is_singleton = (sums["whole"] + sums["cut"] == 1)[key_idx]
        sums["members"][key_idx[is_singleton]] = member_ids[is_singleton]
        return key_partitioner.pack(
            key_partitioner.bucket_of(sums["key"]), batch=batch_key[0].as_py(), **sums
        )

    def merge_partial_stats(parcels: pa.Table) -> pa.Table:
        partials = key_partitioner.unpack(parcels)
        is_singleton = partials["whole"] + partials["cut"] == 1
        partials["members"] = np.where(
            is_singleton, splitmix64(partials["members"]), partials["members"]
        )
        key_idx, sums = _sum_by_key(
            **{name: partials[name] for name in _KEY_STATS_FIELDS}
        )
        has_match = ((sums["whole"] > 0) & (sums["whole"] + sums["cut"] > 1))[key_idx]
        for name in ("whole", "cut"):
            sums[name] = sums[name].clip(max=2**31)
        matched_stats = {
            name: values[key_idx[has_match]] for name, values in sums.items()
        }
        return batch_partitioner.pack(partials["batch"][has_match], **matched_stats)

    def build_batch_entries(rows: pa.Table, parcels: pa.Table) -> pa.Table:
        signatures = Signatures.of(rows["text"].combine_chunks(), similarity)
        budgets = similarity.max_difference(rows["size"].to_numpy()) + 1
        entries = _build_entry_table(
            signatures, budgets, batch_partitioner.unpack(parcels)
        )
        release_memory()
        entry_rows = rows.select(["set_id", "size", "shared"]).take(entries["owner"])
        entry_rows = entry_rows.add_column(0, "list_id", entries["list_id"])
        return entry_rows.append_column("is_probe", entries["is_probe"])

    def group_by_batch():
        batch_expr = f"pmod(xxhash64(set_id), {n_batches}) AS batch"
        return sets.selectExpr("set_id", "text", "size", "shared", batch_expr).groupBy(
            "batch"
        )

    key_stats = key_partitioner.deliver(
        group_by_batch().applyInArrow(compute_partial_stats, PARCEL_SCHEMA)
    ).applyInArrow(merge_partial_stats, PARCEL_SCHEMA)
    return (
        group_by_batch()
        .cogroup(batch_partitioner.deliver(key_stats))
        .applyInArrow(build_batch_entries, _ENTRY_SCHEMA)
    )


def allocate_budgets(
    owner: np.ndarray,
    exact_cost: np.ndarray,
    deletion_cost: np.ndarray,
    budgets: np.ndarray,
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 per segment, cheapest first, until each set's budget is spent.

    A segment's second increment requires its first, so if it is cheaper, both use their mean cost.
    """
    mean_cost = (exact_cost + deletion_cost) / 2
    increment_costs = np.column_stack(
        [np.minimum(exact_cost, mean_cost), np.maximum(deletion_cost, mean_cost)]
    )
    cheapest_first = np.lexsort((increment_costs.ravel(), np.repeat(owner, 2)))
    selected = cheapest_first[positions(2 * find_run_starts(owner), budgets)]
    return np.bincount(selected // 2, minlength=len(owner))


def _sum_by_key(key: np.ndarray, **columns: np.ndarray) -> tuple[np.ndarray, dict]:
    """Return each row's index into the distinct keys, and those keys with their column sums."""
    unique_keys, key_idx = np.unique(key, return_inverse=True)
    sums = {name: np.zeros(len(unique_keys), np.uint64) for name in columns}
    for name, values in columns.items():
        np.add.at(sums[name], key_idx, values.astype(np.uint64))
    return key_idx, {"key": unique_keys, **sums}


def _build_entry_table(
    signatures: Signatures, budgets: np.ndarray, key_stats: np.ndarray
) -> pa.Table:
    """Build the deduplicated postings and probes for one batch.

    Each key has two posting lists, with ids derived from the hash of its members: one for sets that
    have it as a full subset, and one for sets that have it as a 1-deletion variant.
    """
    key_stats = key_stats.take(np.argsort(key_stats["key"]))
    keys = np.ascontiguousarray(key_stats["key"])
    subset_stats = lookup_sorted(keys, key_stats, signatures.whole)
    deletion_stats = lookup_sorted(keys, key_stats, signatures.cut)
    n_equal = subset_stats["whole"].clip(min=1) - 1
    n_larger = subset_stats["cut"]
    n_smaller = deletion_stats["whole"]
    subset_sizes = np.bincount(signatures.segment, minlength=len(signatures.whole))
    subset_weight, deletion_weight = (
        np.where(subset_sizes == n, _EMPTY_SUBSET_COST, 1) for n in (0, 1)
    )
    exact_cost = n_equal * subset_weight
    deletion_cost = (
        n_larger * subset_weight
        + np.bincount(signatures.segment, n_smaller, len(subset_sizes))
        * deletion_weight
    )
    is_home = signatures.is_home
    allocation = np.zeros(len(signatures.whole), np.int64)
    allocation[is_home] = allocate_budgets(
        signatures.owner[is_home], exact_cost[is_home], deletion_cost[is_home], budgets
    )

    def make_entries(
        is_probe: bool, list_id: np.ndarray, owner: np.ndarray, mask: np.ndarray
    ) -> pa.Table:
        probe_flags = np.full(mask.sum(), is_probe)
        list_id = list_id[mask].view(np.int64)
        return pa.table(
            {"list_id": list_id, "owner": owner[mask], "is_probe": probe_flags}
        )

    deletion_owner = signatures.owner[signatures.segment]
    entries = [
        make_entries(
            False, subset_stats["members"], signatures.owner, subset_stats["whole"] > 0
        ),
        make_entries(False, ~deletion_stats["members"], deletion_owner, n_smaller > 0),
        make_entries(
            True,
            subset_stats["members"],
            signatures.owner,
            (allocation > 0) & (n_equal > 0),
        ),
        make_entries(
            True,
            ~subset_stats["members"],
            signatures.owner,
            (allocation > 1) & (n_larger > 0),
        ),
        make_entries(
            True,
            deletion_stats["members"],
            deletion_owner,
            (allocation > 1)[signatures.segment] & (n_smaller > 0),
        ),
    ]
    table = pa.concat_tables(entries)
    return table.group_by(table.column_names, use_threads=False).aggregate([])
