"""Top-k selection over a whole table or per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gablework.operators.frames import sort_keys
from gablework.operators.numbering import number_rows
from gablework.operators.sizing import fits_broadcast
from gablework.sources.scratch import materialize

SHORTLIST_ROWS = 200


def top_k(rows: DataFrame, order: Sequence[str], k: int | None) -> DataFrame:
    """Return the first ``k`` rows sorted by a tie-free ``order``, with their rank as ``row_no``.

    Each task keeps only its local top ``k``, which avoids a shuffle. ``k=None`` ranks all rows.
    """
    if k is None:
        return number_rows(rows, order, "row_no", keep_order=True)
    top_rows = rows.orderBy(*sort_keys(order)).limit(k)
    return top_rows.selectExpr(
        "*", f"row_number() OVER (ORDER BY {', '.join(order)}) AS row_no"
    )


def build_shortlist(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return fewer than ``SHORTLIST_ROWS`` rows that sort strictly before all the others.

    The result carries a broadcast hint.
    """
    head = rows.orderBy(*sort_keys(order)).limit(SHORTLIST_ROWS)
    head = head.selectExpr(
        "*", f"count(*) OVER (ORDER BY {', '.join(order)}) AS _with_ties"
    )
    return broadcast(head.filter(f"_with_ties < {SHORTLIST_ROWS}").drop("_with_ties"))


def top_k_of_join(
    order: Sequence[str],
    k: int | None,
    parents: Sequence[DataFrame],
    whole: Callable[[], DataFrame],
    beginning: Callable[[], DataFrame],
) -> DataFrame:
    """Return the ``top_k`` of the join built by ``whole``, avoiding a shuffle where possible.

    ``beginning`` builds the same join from a ``build_shortlist`` result, so it yields the join's
    first rows. If it yields at least ``k``, the result costs one scan per table. Otherwise, or if
    the ``parents`` are small enough to broadcast anyway, the full join is ranked.
    """
    if k is not None and k < SHORTLIST_ROWS and not all(map(fits_broadcast, parents)):
        top_rows = materialize(top_k(beginning(), order, k))
        if top_rows.count() == k:
            return top_rows.orderBy("row_no").limit(k)
    return top_k(whole(), order, k)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with their rank as ``row_no``.

    For ``k`` up to 1000, Spark limits each group to ``k`` rows per task before the shuffle, so a
    hot key costs no more than any other.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS row_no").filter(
        f"row_no <= {k:d}"
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return top_k_per_group(rows, keys, order, 1).drop("row_no")
