"""Event sessionization that tolerates heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gablework.functions.clock import seconds_between, time_bucket
from gablework.operators.frames import aggregate_by
from gablework.operators.skew import lookup_join


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    item_col: str,
    gap_seconds: int,
    min_events: int = 1,
) -> DataFrame:
    """Return each key's sessions of at least ``min_events``, split at gaps over ``gap_seconds``.

    The columns are ``key``, ``first_at``, ``last_at``, ``event_count`` and ``item_count``, the
    distinct count of ``item_col``. Events in the same ``gap_seconds`` time bucket always share a
    session, so they are pre-aggregated and each key's window holds at most one row per bucket.
    """
    bucketed = events.selectExpr(
        key, time_col, item_col, f"{time_bucket(time_col, gap_seconds)} AS slot"
    )
    buckets = aggregate_by(
        bucketed,
        [key, "slot"],
        f"min({time_col}) AS opens",
        f"max({time_col}) AS closes",
        "count(*) AS size",
    )
    key_window = f"OVER (PARTITION BY {key} ORDER BY slot)"
    gap_expr = seconds_between(f"lag(closes) {key_window}", "opens")
    starts = buckets.selectExpr(
        "*", f"IF({gap_expr} <= {gap_seconds}, NULL, opens) AS start"
    )
    session_window = f"OVER (PARTITION BY {key}, first_at)"
    sessions = starts.selectExpr(
        "*", f"max(start) {key_window} AS first_at"
    ).selectExpr(
        key,
        "slot",
        "first_at",
        f"max(closes) {session_window} AS last_at",
        f"sum(size) {session_window} AS event_count",
    )
    items = bucketed.select(key, "slot", item_col).distinct()
    session_items = lookup_join(
        items, sessions.filter(f"event_count >= {min_events}"), [key, "slot"]
    )
    session_cols = [key, "first_at", "last_at", "event_count"]
    return aggregate_by(
        session_items, session_cols, f"count(DISTINCT {item_col}) AS item_count"
    )
