"""Deduplication equivalent to inserting rows sequentially under multiple unique constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gablework.operators.components import connected_components
from gablework.operators.frames import alias_expressions, aggregate_by, union_all
from gablework.operators.matching import prefilter_by_keys
from gablework.operators.numbering import add_group_row_number
from gablework.operators.sizing import fits_broadcast, materialize_for_stats
from gablework.operators.skew import key_hash, lookup_join
from gablework.sources.scratch import materialize

Keys = Sequence[Sequence[str]]

# Maximum rows per cluster to resolve sequentially in one pass.
LOCAL_RESOLVE_ROWS = 100_000


def deduplicate_by_keys(
    rows: DataFrame, keys: Keys, order: str, settle_rows: int = LOCAL_RESOLVE_ROWS
) -> DataFrame:
    """Return the ``order`` and key columns of rows that share no key with an earlier *kept* row.

    ``order`` must be a unique integer column, and keys must be non-null. Dropped rows cause no
    conflicts: of (a, x), (b, x), (b, y), the first and third are kept. Deduplicating one key at a
    time would lose the third, so multiple keys require a greedy matching. Rows with no conflicts,
    usually nearly all, are kept without further processing.
    """
    if len(keys) == 1:
        return aggregate_by(rows, keys[0], f"min({order}) AS {order}")

    rows = rows.select(order, *dict.fromkeys(column for key in keys for column in key))
    candidates = materialize(find_duplicate_candidates(rows, keys))
    survivors = _greedy_matching(candidates, keys, order, settle_rows)
    if not survivors:
        return rows
    duplicates = candidates.select(order).join(union_all(survivors), order, "left_anti")
    return rows.join(materialize(duplicates), order, "left_anti")


def find_duplicate_candidates(rows: DataFrame, keys: Keys) -> DataFrame:
    """Return all rows that share any of ``keys`` with another row, with a few false positives.

    Only one hash per row and key is shuffled, leaving few rows for exact comparison of wide keys.
    """
    hashes = {f"_hash_{i}": key_hash([str(i), *key]) for i, key in enumerate(keys)}
    occurrences = rows.selectExpr(
        f"explode(array({', '.join(hashes.values())})) AS hash"
    )
    duplicate_hashes = (
        occurrences.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if not fits_broadcast(duplicate_hashes):
        duplicate_hashes = materialize(duplicate_hashes)
        if duplicate_hashes.isEmpty():
            return rows.limit(0)
    flagged = hashed = rows.selectExpr("*", *alias_expressions(hashes))
    if len(keys) == 1 and not fits_broadcast(duplicate_hashes):
        return prefilter_by_keys(
            hashed, duplicate_hashes.toDF(*hashes), list(hashes)
        ).select(*rows.columns)
    for name in hashes:
        flags = duplicate_hashes.selectExpr(f"hash AS {name}", f"true AS {name}_shared")
        flagged = lookup_join(flagged, flags, [name], "left", skewed_like=hashed)
    return flagged.filter(" OR ".join(f"{name}_shared" for name in hashes)).select(
        *rows.columns
    )


def _greedy_matching(
    pending: DataFrame, keys: Keys, order: str, settle_rows: int
) -> list[DataFrame]:
    """Return the kept rows' ``order`` in batches, following Blelloch, Fineman and Shun (SPAA 2012).

    A row that is earliest on all of its keys is kept, and conflicting rows are dropped. This
    parallel step resolves even the largest groups at once, but only two rows of a conflict chain.
    The remaining rows form clusters that share no key, which are processed in parallel, each one
    sequentially. If a cluster is too large for one task, each pass resolves only its earliest rows.
    This is still exact because later rows cannot affect them.
    """
    survivors = []
    while (n_pending := pending.count()) > settle_rows:
        first_on_all_keys = pending
        for key in keys:
            first_per_key = aggregate_by(
                pending, key, f"min({order}) AS {order}"
            ).select(order)
            first_on_all_keys = first_on_all_keys.join(
                first_per_key, order, "left_semi"
            )
        survivors.append(materialize(first_on_all_keys))
        pending = materialize(_drop_conflicting_rows(pending, survivors[-1], keys))
        if len(survivors) == 1:
            pending = materialize(_assign_clusters(pending, keys, order))
        starts = materialize_for_stats(
            aggregate_by(pending, ["_cluster"], "min(_place) AS _start")
        )
        earliest = lookup_join(pending, starts, ["_cluster"]).filter(
            f"_place - _start < {settle_rows}"
        )
        survivors.append(materialize(_settle(earliest, keys, order)))
        pending = materialize(_drop_conflicting_rows(pending, survivors[-1], keys))
    if n_pending:
        survivors.append(_settle(pending.withColumn("_cluster", lit(0)), keys, order))
    return [rows.select(order) for rows in survivors]


def _drop_conflicting_rows(
    pending: DataFrame, kept: DataFrame, keys: Keys
) -> DataFrame:
    remaining = pending
    for key in keys:
        remaining = lookup_join(
            remaining, kept.select(*key), key, "left_anti", skewed_like=pending
        )
    return remaining


def _assign_clusters(rows: DataFrame, keys: Keys, order: str) -> DataFrame:
    """Add each row's connected component by shared keys (``_cluster``) and rank in it (``_place``)."""

    def build_edges(key: Sequence[str]) -> DataFrame:
        groups = aggregate_by(rows, key, f"min({order}) AS _first", "count(*) AS _size")
        conflicts = lookup_join(
            rows, materialize_for_stats(groups.filter("_size > 1")), key
        )
        return conflicts.filter(f"_first < {order}").select("_first", order)

    clusters = connected_components(union_all(map(build_edges, keys)))
    labelled = rows.join(
        clusters.selectExpr(f"node AS {order}", "component"), order, "left"
    )
    labelled = labelled.selectExpr(
        *rows.columns, f"coalesce(component, {order}) AS _cluster"
    )
    return add_group_row_number(materialize(labelled), ["_cluster"], [order], "_place")


def _settle(rows: DataFrame, keys: Keys, order: str) -> DataFrame:
    """Deduplicate each cluster sequentially by ``order`` and return the kept rows."""

    def deduplicate_partition(batches):
        current_cluster, seen_keys = None, set()
        for batch in batches:
            key_values = [
                zip(*(batch[name].to_pylist() for name in key)) for key in keys
            ]
            keep_mask = []
            for cluster, *values in zip(batch["_cluster"].to_pylist(), *key_values):
                if cluster != current_cluster:
                    current_cluster, seen_keys = cluster, set()
                keep_mask.append(seen_keys.isdisjoint(enumerate(values)))
                if keep_mask[-1]:
                    seen_keys.update(enumerate(values))
            yield batch.filter(keep_mask)

    sorted_rows = rows.repartition("_cluster").sortWithinPartitions("_cluster", order)
    return sorted_rows.mapInArrow(deduplicate_partition, rows.schema)
