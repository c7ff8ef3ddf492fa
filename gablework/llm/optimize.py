"""Minimization of smooth loss functions for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Return the dot product. Unlike ``@``, the summation order is independent of thread count."""
    return (a * b).sum()


def chance(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(objective: Callable, x: np.ndarray, steps: int = 80) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns ``(value, gradient)``."""
    (value, gradient), history = objective(x), []
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(dot(delta_x, direction) / dot(delta_x, delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            direction *= dot(*history[-1]) / dot(history[-1][1], history[-1][1])
        else:
            direction /= np.abs(gradient).max()
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - dot(delta_grad, direction) / dot(delta_x, delta_grad)
            ) * delta_x

        while (trial := objective(x + direction))[0] > value + dot(
            gradient, direction
        ) / 1e4:
            direction /= 2
        if dot(direction, trial[1] - gradient) <= 0:
            break
        history = [*history[-9:], (direction, trial[1] - gradient)]
        x, (value, gradient) = x + direction, trial
    return x
