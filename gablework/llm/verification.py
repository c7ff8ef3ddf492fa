"""Verify similarity join candidates tile by tile, without materializing candidate pairs.

Each tile contains anchor sets and probe sets. An anchor's candidates are the probes that share a
slot with it. A task filters candidates by shingle hash, confirms each match on the exact shingles,
and skips candidates already in the anchor's connected component. Each text is therefore shuffled
once per tile, and a tile emits fewer edges than it has sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gablework.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    positions,
    release_memory,
    find_run_starts,
)
from gablework.llm.segment_index import Similarity
from gablework.llm.shingles import shingle_hashes, shingle_set
from gablework.operators.frames import aggregate_by
from gablework.operators.matching import prefilter_by_keys
from gablework.sources.scratch import materialize

# Tiles with more shingles than this on either side are split; smaller tiles share a task.
TILE_SHINGLES = 200_000


def verified_links(
    assignments: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the components of similar anchors and probes.

    ``assignments`` has the columns ``tile``, ``slot``, ``is_anchor`` and ``member``, a struct of
    ``set_id``, ``size``, ``shared`` and ``component``. ``sets`` provides the ``text`` of each set.
    """
    members = aggregate_by(
        assignments, ["tile", "is_anchor", "member"], "collect_set(slot) AS slots"
    )
    members = materialize(members.select("tile", "is_anchor", "member.*", "slots"))
    tiles = aggregate_by(
        members,
        ["tile"],
        "sum(IF(is_anchor, size, 0)) AS anchored",
        "sum(IF(is_anchor, 0, size)) AS visiting",
    ).selectExpr(
        "*",
        f"anchored DIV {TILE_SHINGLES} + 1 AS down",
        f"visiting DIV {TILE_SHINGLES} + 1 AS across",
    )
    tiles = materialize(tiles.filter("anchored > 0 AND visiting > 0"))
    total_shingles = tiles.selectExpr(
        "sum(anchored * across + visiting * down)"
    ).collect()[0][0]
    if not total_shingles:
        return sets.selectExpr("set_id AS a", "set_id AS b").limit(0)

    cell_expr = (
        "IF(is_anchor, pmod(xxhash64(set_id), down), part),"
        " IF(is_anchor, part, pmod(xxhash64(set_id), across))"
    )
    task_members = (
        members.join(tiles.select("tile", "down", "across"), "tile")
        .selectExpr(
            "*", "explode(sequence(0L, IF(is_anchor, across, down) - 1)) AS part"
        )
        .selectExpr(
            "*",
            f"pmod(xxhash64(tile, {cell_expr}), {total_shingles // TILE_SHINGLES + 1}) AS task",
        )
        .drop("tile", "down", "across", "part")
    )
    texts = prefilter_by_keys(sets.select("set_id", "text"), members, ["set_id"])

    def verify_candidates(rows: pa.Table) -> pa.Table:
        ids = rows["set_id"].to_numpy()[_find_spanning_edges(rows, similarity)]
        release_memory()
        return pa.table({"a": ids[:, 0], "b": ids[:, 1]})

    return (
        task_members.join(texts, "set_id")
        .groupBy("task")
        .applyInArrow(verify_candidates, "a bigint, b bigint")
    )


def _find_spanning_edges(rows: pa.Table, similarity: Similarity) -> np.ndarray:
    texts = rows["text"].combine_chunks()
    slots = rows["slots"].combine_chunks()
    hashes, sizes = shingle_hashes(texts, similarity.width)
    offsets = sizes_to_offsets(sizes)
    shared_counts = rows["shared"].to_numpy()
    component = rows["component"].to_numpy().copy()
    is_anchor = rows["is_anchor"].to_numpy()
    slot_rows = sizes_to_parent_indices(slots.value_lengths().to_numpy())
    probe_rows, probe_slots = (
        slot_rows[~is_anchor[slot_rows]],
        slots.flatten().to_numpy()[~is_anchor[slot_rows]],
    )
    slot_order = np.argsort(probe_slots)
    probe_rows, probe_slots = probe_rows[slot_order], probe_slots[slot_order]

    def find_candidates(anchor: int) -> np.ndarray:
        anchor_slots = slots[anchor].values.to_numpy()
        starts, stops = (
            np.searchsorted(probe_slots, anchor_slots, side)
            for side in ("left", "right")
        )
        candidates = np.sort(probe_rows[positions(starts, stops - starts)])
        candidates = candidates[find_run_starts(candidates)]
        max_overlap = shared_counts[candidates].clip(max=shared_counts[anchor])
        return candidates[
            similarity.holds(max_overlap, sizes[candidates] + sizes[anchor])
        ]

    def filter_by_hash_similarity(anchor: int, candidates: np.ndarray) -> np.ndarray:
        anchor_hashes = hashes[offsets[anchor] : offsets[anchor + 1]]
        probe_hashes = hashes[positions(offsets[candidates], sizes[candidates])]
        is_common = (
            anchor_hashes.take(
                np.searchsorted(anchor_hashes, probe_hashes), mode="clip"
            )
            == probe_hashes
        )
        overlap = np.add.reduceat(
            is_common, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[similarity.holds(overlap, sizes[candidates] + sizes[anchor])]

    @lru_cache(2)
    def get_shingles(row: int) -> set:
        return shingle_set(texts[row].as_buffer().to_pybytes(), similarity.width)

    def is_similar_by_shingles(anchor: int, probe: int) -> bool:
        anchor_shingles = get_shingles(anchor)
        probe_shingles = get_shingles(probe)
        return similarity.holds(
            len(anchor_shingles & probe_shingles),
            len(anchor_shingles) + len(probe_shingles),
        )

    edges = []
    for anchor in np.flatnonzero(is_anchor).tolist():
        pending, batch_size = find_candidates(anchor), 16
        while len(pending := pending[component[pending] != component[anchor]]):
            for probe in filter_by_hash_similarity(
                anchor, pending[:batch_size]
            ).tolist():
                if component[probe] != component[anchor] and is_similar_by_shingles(
                    anchor, probe
                ):
                    component[component == component[probe]] = component[anchor]
                    edges.append((anchor, probe))
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
    return np.array(edges, np.int64).reshape(-1, 2)
