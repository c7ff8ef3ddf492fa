"""Fit a two-way fixed effects model (group effect plus period effect) by least squares.

The number of groups is unbounded, so group effects are never estimated. Demeaning within each group
leaves a system in the period effects alone (Frisch-Waugh-Lovell theorem), which is solved by
conjugate gradients. Each iteration scans the groups once and collects one value per period.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from gablework.operators.components import connected_components
from gablework.operators.frames import aggregate_by
from gablework.sources.scratch import materialize

_TOLERANCE = 1e-12


def fit_period_effects(
    cells: DataFrame, n_periods: int, base: int
) -> list[float | None]:
    """Return each period's effect relative to ``base``, or None if no chain of groups connects them.

    ``cells`` has one row per ``group`` and zero-based ``period``, with the observation count ``n``
    and the sum of the values, ``total``.
    """
    groups = aggregate_by(
        cells,
        ["group"],
        "collect_list(struct(period, n, total)) AS cells",
        "sum(n) AS group_n",
        "sum(total) / sum(n) AS mean",
    )
    # Groups observed in only one period carry no information about period effects.
    groups = materialize(groups.filter("size(cells) > 1").drop("group"))
    is_free = _is_connected_to(base, groups, n_periods)
    is_free[base] = False

    def sum_by_period(df: DataFrame, *exprs: str) -> np.ndarray:
        sums = np.zeros((n_periods, len(exprs)))
        exploded = df.selectExpr("*", "inline(cells)")
        for period, *totals in aggregate_by(
            exploded, ["period"], *map("sum({})".format, exprs)
        ).collect():
            sums[period] = totals
        return sums.T * is_free

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        effects_expr = f"array({', '.join(f'{value:.17e}D' for value in effects)})"
        mean_expr = f"aggregate(cells, 0D, (sum, c) -> sum + c.n * {effects_expr}[c.period]) / group_n AS mean"
        return sum_by_period(
            groups.selectExpr("cells", mean_expr),
            f"n * ({effects_expr}[period] - mean)",
        )[0]

    rhs, diagonal = sum_by_period(groups, "total - n * mean", "n - n / group_n * n")
    effects = _conjugate_gradients(
        apply_normal_matrix, rhs, np.where(is_free, diagonal, 1)
    )
    return [
        float(e) if is_free[period] or period == base else None
        for period, e in enumerate(effects)
    ]


def _is_connected_to(base: int, groups: DataFrame, n_periods: int) -> np.ndarray:
    edges = groups.selectExpr(
        "array_min(cells.period)", "explode(cells.period)"
    ).distinct()
    component = np.arange(n_periods)
    for row in connected_components(edges).collect():
        component[row.node] = row.component
    return component == component[base]


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` with a Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    # In exact arithmetic, this would take at most one iteration per unknown.
    for _ in range(10 * len(rhs) + 1):
        if error <= _TOLERANCE**2 * initial_error:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    raise ArithmeticError("The effects of the periods did not converge.")
