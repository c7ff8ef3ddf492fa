"""DataFrame size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gablework.sources.scratch import materialize

MEGABYTE = 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's estimate: reliable for scans, far too high after filters and joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_for_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to get accurate size statistics, unless they already fit a broadcast.

    Intended for a join side that is usually small, where an overestimate would make Spark start
    shuffling the other side. Once materialized, the rows are broadcast if small, or else shuffled.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(rows: DataFrame, bytes_per_task: int) -> int:
    """Return the shuffle partition count, reduced for small inputs, for when AQE can't coalesce."""
    return min(
        get_shuffle_partitions(rows), 2 + estimate_size_bytes(rows) // bytes_per_task
    )
