"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Global shingle counts give an upper bound on each text's overlap with any other. Texts whose
   bound is too low are pruned, and exact duplicates are collapsed into a single shingle set.
2. The pigeonhole index in ``segment_index`` generates candidates from the remaining sets.
3. Candidates are verified on their actual words, and the edges are merged into connected components.

Pairs within a group are never enumerated. Each set is first compared with a pivot from its posting
lists, which connects most of a group. If long lists remain unresolved, as with a common template,
the short lists are resolved and shingles are recounted by component: near duplicates no longer
inflate each other's overlap bounds, so most sets can be pruned. All probes and postings still in
different components are then compared in bounded tiles, so no edge that would change a group is
missed. Hot keys are pre-aggregated before the shuffle, and joins on them use materialized tables so
that Spark can split skewed partitions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gablework.llm.arrays import BLOCK_BYTES, blocks, sizes_to_parent_indices
from gablework.llm.corpus import TEXT_HASH, select_id_and_text, deduplicate_by_group
from gablework.llm.segment_index import Similarity, build_index_entries
from gablework.llm.shingles import NO_OWNER, count_shingles, shingle_hashes
from gablework.llm.verification import verified_links
from gablework.operators.components import connected_components
from gablework.operators.frames import aggregate_by, union_all
from gablework.operators.matching import prefilter_by_keys
from gablework.operators.skew import lookup_join
from gablework.sources.scratch import materialize, materialize_and_cleanup

# Above this many unresolved pairs per index entry, try more pivots before comparing exhaustively.
PAIRS_PER_ENTRY = 1000
# Recount shingles if lists longer than SHORT_LIST leave over PAIRS_PER_SET unresolved pairs per set.
SHORT_LIST, PAIRS_PER_SET = 64, 100

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PROFILE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, shared bigint, digest binary, text string"
_ROW_KEY = "struct(doc_id IS NULL AS is_null, doc_id, text_hash)"
_ENTRY_COLUMNS = ("list_id", "set_id", "size", "shared", "is_probe")
_MEMBER_STRUCT = "struct(set_id, size, shared, component)"


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` and ``kept`` for each row.

    A component contains rows transitively connected by similar texts. Its smallest id becomes the
    ``component_id``, and that row is marked ``kept``; null ids sort last and ``text_hash`` breaks
    ties. The similarity threshold is inclusive. Null texts and texts without words have no shingles
    and remain singletons. Duplicate rows are preserved, texts are never truncated, and empty input
    produces empty output.
    """

    def build_groups() -> DataFrame:
        profiles = _profile_texts(select_id_and_text(docs), similarity)
        candidates = profiles.filter("digest IS NOT NULL")
        sets = aggregate_by(
            candidates,
            ["digest"],
            "any_value(text) AS text",
            "min(n_shingles) AS size",
            "min(shared) AS shared",
            f"min({_ROW_KEY}) AS first",
            "count(*) AS copies",
        )
        sets = materialize(
            sets.selectExpr("*", "monotonically_increasing_id() AS set_id")
        )
        labelled = materialize(
            _assign_components(sets.drop("text"), _find_components(sets, similarity))
        )
        groups = aggregate_by(
            labelled, ["component"], "min(first) AS first", "sum(copies) AS copies"
        )
        groups = labelled.select("digest", "component").join(
            materialize(groups), "component"
        )
        grouped = lookup_join(candidates.drop("text"), materialize(groups), ["digest"])
        singletons = profiles.filter("digest IS NULL").selectExpr(
            "*", f"{_ROW_KEY} AS first", "1L AS copies"
        )
        return union_all([grouped, singletons]).selectExpr(
            "doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "copies AS group_size",
            f"first <=> {_ROW_KEY} AS kept",
            "text_hash",
        )

    with _limit_arrow_batch_size(docs.sparkSession):
        return materialize_and_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns."""
    return deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, similarity).filter("group_size > 1")
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at one block, since Spark and its workers each buffer a batch."""
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_value)


def _profile_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's shingle set size, plus the text and its digest for candidate duplicates."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            _, sizes = shingle_hashes(block["text"], similarity.width)
            shared_counts = sizes - block["n_private"].fill_null(0).to_numpy()
            tokenized = (
                text.lower().split()
                for text in block["text"].cast(pa.binary()).to_pylist()
            )
            digests = [
                hashlib.sha256(b" ".join(words)).digest() if words else None
                for words in tokenized
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "text_hash": block["text_hash"],
                    "n_shingles": sizes,
                    "shared": shared_counts,
                    "digest": pa.array(digests, pa.binary()),
                    "text": block["text"],
                }
            )

    shingle_counts = materialize(count_shingles(texts, similarity.width))
    is_singleton = (
        f"(100 * (n_shingles - n_private) < {similarity.percent} * n_shingles) IS TRUE"
    )
    candidates = shingle_counts.filter(f"NOT ({is_singleton})")
    keyed = texts.selectExpr(
        "*", f"coalesce(doc_id, {NO_OWNER}) AS id", f"{TEXT_HASH} AS text_hash"
    )
    candidate_texts = prefilter_by_keys(keyed, candidates, ["id"]).join(
        candidates, "id"
    )
    singletons = shingle_counts.filter(is_singleton).selectExpr(
        "id AS doc_id", "n_shingles"
    )
    return union_all(
        [
            materialize(candidate_texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)),
            singletons,
        ]
    )


def _find_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``component`` of every set (``node``) that is similar to at least one other."""
    entries = materialize(
        build_index_entries(sets, similarity).filter(_is_candidate_entry(similarity))
    )
    entries = materialize(
        prefilter_by_keys(entries, entries.filter("is_probe"), ["list_id"])
    )
    entries = entries.selectExpr("*", "set_id AS component")
    components = sets.selectExpr("set_id AS node", "set_id AS component").limit(0)

    def verify_and_merge(candidates: DataFrame) -> DataFrame:
        edges = verified_links(candidates, sets, similarity).union(components)
        return materialize(connected_components(edges).drop("size"))

    def find_unresolved(rows: DataFrame) -> tuple[DataFrame, float, int]:
        labelled = materialize(
            _assign_components(rows.select(*_ENTRY_COLUMNS), components)
        )
        rows = materialize(_filter_unresolved_lists(labelled))
        return (
            rows,
            *rows.selectExpr("coalesce(sum(open_pairs), 0)", "count(*)").collect()[0],
        )

    # The set with the fewest unshared shingles is the most likely original of its group.
    pivot_order = "size - shared"
    prev_unresolved_pairs = math.inf
    for attempt in count(1):
        components = verify_and_merge(_with_pivots(entries, pivot_order, similarity))
        entries, unresolved_pairs, n_entries = find_unresolved(entries)
        if (
            unresolved_pairs <= PAIRS_PER_ENTRY * n_entries
            or 2 * unresolved_pairs > prev_unresolved_pairs
        ):
            break
        # A random set outside the largest component most likely belongs to the largest unmerged group.
        pivot_order = f"component = largest, xxhash64({attempt}, set_id)"
        prev_unresolved_pairs = unresolved_pairs

    long_list_entries = entries.filter(f"length > {SHORT_LIST}")
    needs_recount = f"sum(open_pairs) > {PAIRS_PER_SET} * approx_count_distinct(set_id)"
    if long_list_entries.selectExpr(needs_recount).collect()[0][0]:
        components = verify_and_merge(
            _pair_outside_largest_component(entries.filter(f"length <= {SHORT_LIST}"))
        )
        long_list_entries = materialize(
            _assign_components(long_list_entries, components)
        )
        pruned = _prune_by_overlap_bound(
            _recount_shared_shingles(long_list_entries, sets, similarity), similarity
        )
        entries, unresolved_pairs, _ = find_unresolved(pruned)
    return (
        verify_and_merge(_pair_outside_largest_component(entries))
        if unresolved_pairs
        else components
    )


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.selectExpr("node AS set_id", "component AS label")
    labelled = rows.drop("component").join(labels, "set_id", "left")
    return labelled.selectExpr(
        "* EXCEPT (label)", "coalesce(label, set_id) AS component"
    )


def _with_pivots(
    entries: DataFrame, order_by: str, similarity: Similarity
) -> DataFrame:
    """Pair each set with the first eligible pivot among the lists it probes.

    A list's pivot is its first posting. Both postings and pivots are ranked by ``order_by``.
    """
    pivot_expr = f"min(struct({order_by}, {_MEMBER_STRUCT} AS pivot)) AS best"
    pivots = materialize(
        aggregate_by(entries.filter("NOT is_probe"), ["list_id"], pivot_expr)
    )
    probes = (
        entries.filter("is_probe").join(pivots, "list_id").select("*", "best.pivot")
    )
    can_match = _meets_jaccard_threshold(
        "least(shared, pivot.shared)", "size + pivot.size", similarity
    )
    probes = probes.filter(f"component <> pivot.component AND {can_match}")
    return aggregate_by(
        probes, [f"{_MEMBER_STRUCT} AS visitor"], "min(best).pivot AS pivot"
    ).selectExpr(
        "pivot.set_id AS tile",
        "pivot.set_id AS slot",
        "stack(2, true, pivot, false, visitor) AS (is_anchor, member)",
    )


def _filter_unresolved_lists(entries: DataFrame) -> DataFrame:
    """Keep the entries of lists that still have a probe and a posting in different components.

    Each entry gets its list's ``length``, ``largest`` component and an equal share of the unresolved
    pair count (``open_pairs``). Its ``tile`` is the list's minimum component hash. Lists with similar
    members tend to share this value, so the same two sets are compared in few tiles.
    """
    count_exprs = [
        "double(count_if(is_probe)) AS probes",
        "double(count_if(NOT is_probe)) AS postings",
    ]
    cross_component_pairs = (
        "greatest(1, sum(probes) * sum(postings) - sum(probes * postings))"
    )
    list_stats = aggregate_by(
        aggregate_by(entries, ["list_id", "component"], *count_exprs),
        ["list_id"],
        "max_by(component, probes + postings) AS largest",
        "min(xxhash64(component)) AS tile",
        "sum(probes + postings) AS length",
        f"{cross_component_pairs} / sum(probes + postings) AS open_pairs",
        "count(*) > 1 AND sum(probes) > 0 AND sum(postings) > 0 AS is_open",
    )
    return entries.join(
        materialize(list_stats.filter("is_open").drop("is_open")), "list_id"
    )


def _recount_shared_shingles(
    entries: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Cap ``shared`` at the number of shingles also found in another component of ``entries``."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, sizes = shingle_hashes(block["text"], similarity.width)
            parent_rows = block.select(["set_id", "component"]).take(
                sizes_to_parent_indices(sizes)
            )
            yield parent_rows.append_column("shingle", pa.array(hashes.view("<i8")))

    members = materialize(entries.select("set_id", "component").distinct())
    texts = prefilter_by_keys(sets.select("set_id", "text"), members, ["set_id"])
    texts = materialize(texts.join(members, "set_id"))
    shingles = texts.mapInArrow(
        explode_shingles, "set_id bigint, component bigint, shingle bigint"
    )
    shingle_flags = aggregate_by(
        shingles, ["shingle"], "min(component) < max(component) AS is_crossing"
    )
    shared_shingles = prefilter_by_keys(
        shingles, materialize(shingle_flags.filter("is_crossing")), ["shingle"]
    )
    counts = materialize(
        aggregate_by(shared_shingles, ["set_id"], "count(*) AS crossing")
    )
    capped_shared = "least(shared, crossing) AS shared"
    return entries.join(counts, "set_id").selectExpr(
        "* EXCEPT (shared, crossing)", capped_shared
    )


def _prune_by_overlap_bound(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep entries whose overlap bound allows a match with the smallest candidate in their list."""
    entries = materialize(entries.filter(_is_candidate_entry(similarity)))
    min_sizes = aggregate_by(
        entries, ["list_id", "NOT is_probe AS is_probe"], "min(size) AS smallest"
    )
    joined = entries.join(materialize(min_sizes), ["list_id", "is_probe"])
    return joined.filter(
        _meets_jaccard_threshold("shared", "size + smallest", similarity)
    ).drop("smallest")


def _is_candidate_entry(similarity: Similarity) -> str:
    """Build a SQL predicate that keeps all probes and any postings that could match one.

    The posting is the smaller set of a similar pair, so its overlap bound must at least meet the
    threshold against a set of its own size.
    """
    return f"is_probe OR {_meets_jaccard_threshold('shared', '2 * size', similarity)}"


def _meets_jaccard_threshold(
    overlap: str, size_sum: str, similarity: Similarity
) -> str:
    return (
        f"{100 + similarity.percent} * {overlap} >= {similarity.percent} * ({size_sum})"
    )


def _pair_outside_largest_component(entries: DataFrame) -> DataFrame:
    """Build candidate tiles, using the entries outside each list's largest component as anchors.

    One tile pairs their probes with all postings. Another pairs their postings with the largest
    component's probes.
    """
    anchor_flags = """
        CASE WHEN component = largest THEN array(false) WHEN is_probe THEN array(true)
             ELSE array(false, true) END"""
    return entries.selectExpr("*", f"explode({anchor_flags}) AS is_anchor").selectExpr(
        "xxhash64(tile, is_probe = is_anchor) AS tile",
        "xxhash64(list_id, is_probe = is_anchor) AS slot",
        "is_anchor",
        f"{_MEMBER_STRUCT} AS member",
    )
