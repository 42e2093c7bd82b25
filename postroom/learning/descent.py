"""Vector-free L-BFGS: the parameter and gradient vectors stay on the executors.

Every iterate is a linear combination of the initial point and the gradients computed so far. The driver therefore
represents each vector by its few coefficients and only needs the dot products (Gram matrix) of the stored vectors.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_TRIALS = 10
_TOLERANCE = 1e-6

# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9

# Takes a point's coefficients and appends its gradient to the stored vectors.
# Returns the loss and the gradient's dot products with all stored vectors.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _Trial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def _cubic_interpolate(*endpoints: _Trial) -> float:
    """Return the step size that minimizes the cubic interpolant of two trials, clipped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


class _LineSearch:
    def __init__(self, objective: Objective, size: int):
        self.objective = objective
        self.units = np.eye(size)
        self.dots = np.zeros((size, size))
        self.stored = 1

    def dot(self, left: np.ndarray, right: np.ndarray) -> float:
        return left @ self.dots @ right

    def evaluate(self, point: np.ndarray) -> tuple[float, np.ndarray]:
        new_index = self.stored
        loss, dots = self.objective(point[:new_index])
        self.dots[new_index, : new_index + 1] = self.dots[
            : new_index + 1, new_index
        ] = dots
        self.stored += 1
        return loss, self.units[new_index]

    def direction(
        self, gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(self.dot(step, direction) / self.dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = (
                direction * self.dot(step, grad_diff) / self.dot(grad_diff, grad_diff)
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - self.dot(grad_diff, direction) / self.dot(step, grad_diff))
                * step
            )
        return direction

    def along(
        self, point: np.ndarray, direction: np.ndarray, start: _Trial, step_size: float
    ) -> _Trial | None:
        """Search along `direction` for a step satisfying the strong Wolfe conditions; return None on failure."""
        low, high = start, None
        for _ in range(2 * _MAX_LINE_SEARCH_TRIALS):
            loss, gradient = self.evaluate(point + step_size * direction)
            trial = _Trial(step_size, loss, self.dot(gradient, direction), gradient)
            if (
                loss > start.loss + _WOLFE_C1 * step_size * start.slope
                or loss >= low.loss
            ):
                high = trial
            elif abs(trial.slope) <= _WOLFE_C2 * abs(start.slope):
                return trial
            else:
                has_overshot = (
                    trial.slope * (high.length - low.length if high else 1) >= 0
                )
                low, high = trial, low if has_overshot else high
            step_size = _cubic_interpolate(low, high) if high else 1.5 * step_size
        return None


def minimize(objective: Objective, max_iter: int) -> np.ndarray:
    """Minimize the objective starting from stored vector 0, and return the coefficients of the final iterate.

    Stops after `max_iter` iterations, on convergence, or when the line search fails.
    """
    line_search = _LineSearch(objective, 2 + 2 * _MAX_LINE_SEARCH_TRIALS * max_iter)
    point, history = line_search.units[0], []
    loss, gradient = line_search.evaluate(point)
    for _ in range(max_iter):
        grad_norm = np.sqrt(line_search.dot(gradient, gradient))
        if grad_norm <= _TOLERANCE * loss:
            break
        direction = line_search.direction(gradient, history[-_HISTORY_SIZE:])
        start = _Trial(0.0, loss, line_search.dot(gradient, direction), gradient)
        trial = line_search.along(
            point, direction, start, 1.0 if history else 1 / grad_norm
        )
        if trial is None:
            break
        history.append((trial.length * direction, trial.gradient - gradient))
        point = point + trial.length * direction
        loss = trial.loss
        gradient = trial.gradient
    return point[: line_search.stored]
