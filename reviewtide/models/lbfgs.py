"""Vector-free L-BFGS, which uses only inner products (Chen et al., "Large-scale L-BFGS using MapReduce").

Every iterate is a linear combination of the initial point and the gradients computed so far. These basis vectors can
therefore stay on the executors, while the driver represents each vector by a few coefficients. The settings and line
search match MLlib's, so both take the same steps.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_FLAT_GRADIENT = 1e-8
_SHORTEST_STEP = 1e-10

# Constants for the strong Wolfe conditions, and the trial limit for each of the bracketing and zoom phases.
_DECREASE, _CURVATURE = 1e-4, 0.9
_MAX_LINE_SEARCH_TRIALS = 10

# Takes a point's coefficients and appends the gradient at that point to the basis. Returns the objective value
# and the gradient's inner product with each basis vector, ending with itself.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _Point(NamedTuple):
    place: np.ndarray
    value: float
    gradient: np.ndarray


class _Trial(NamedTuple):
    step: float
    slope: float
    point: _Point


class _Subspace:
    """The subspace spanned by the initial point and the gradients, with up to ``capacity`` basis vectors."""

    def __init__(self, objective: Objective, capacity: int):
        self._objective, self._size = objective, 1
        self._products = np.zeros((capacity, capacity))

    def unit(self, index: int) -> np.ndarray:
        return np.eye(1, len(self._products), index)[0]

    def used(self, vector: np.ndarray) -> np.ndarray:
        return vector[: self._size]

    def dot(self, left: np.ndarray, right: np.ndarray) -> float:
        return (
            self.used(left)
            @ self._products[: self._size, : self._size]
            @ self.used(right)
        )

    def norm(self, vector: np.ndarray) -> float:
        return np.sqrt(abs(self.dot(vector, vector)))

    def visit(self, coefficients: np.ndarray) -> _Point:
        value, products = self._objective(self.used(coefficients))
        index, self._size = self._size, self._size + 1
        self._products[index, : self._size] = self._products[: self._size, index] = (
            products
        )
        return _Point(coefficients, value, self.unit(index))


def minimise(objective: Objective, max_iterations: int) -> np.ndarray:
    """Minimise ``objective`` and return the coefficients of the best point found.

    A failed line search resets the history, and two consecutive failures stop the optimisation.
    """
    subspace = _Subspace(
        objective, capacity=2 + 4 * _MAX_LINE_SEARCH_TRIALS * max_iterations
    )
    current = subspace.visit(subspace.unit(0))
    history = deque(maxlen=_HISTORY_SIZE)
    iteration, failures = 0, 0
    while iteration < max_iterations and failures < 2:
        gradient_norm = subspace.norm(current.gradient)
        if gradient_norm <= max(_TOLERANCE * abs(current.value), _FLAT_GRADIENT):
            break
        direction = _compute_search_direction(subspace, current.gradient, history)
        trial = _search(
            subspace,
            current,
            direction,
            1.0 if iteration else 1 / subspace.norm(direction),
        )
        if trial is None or trial.step * gradient_norm < _SHORTEST_STEP:
            history.clear()
            failures += 1
        else:
            history.append(
                (trial.step * direction, trial.point.gradient - current.gradient)
            )
            current = trial.point
            iteration = iteration + 1
            failures = 0
    return subspace.used(current.place)


def _compute_search_direction(
    subspace: _Subspace,
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Run the two-loop recursion over the recent position differences ``s`` and gradient differences ``y``."""
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(subspace.dot(s, direction) / subspace.dot(s, y))
        direction = direction - alphas[-1] * y
    if history:
        s, y = history[-1]
        direction = direction * (subspace.dot(s, y) / subspace.dot(y, y))
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - subspace.dot(y, direction) / subspace.dot(s, y)) * s
        )
    return direction


def _search(
    subspace: _Subspace, current: _Point, direction: np.ndarray, step: float
) -> _Trial | None:
    """Line-search along ``direction`` for a step satisfying the strong Wolfe conditions. Return None on failure."""
    start = _Trial(0.0, subspace.dot(current.gradient, direction), current)

    def evaluate_step(step: float) -> _Trial:
        point = subspace.visit(current.place + step * direction)
        return _Trial(step, subspace.dot(point.gradient, direction), point)

    def overshoots(trial: _Trial, best: _Trial) -> bool:
        value = trial.point.value
        return (
            value > current.value + _DECREASE * trial.step * start.slope
            or value >= best.point.value
        )

    def satisfies_curvature(trial: _Trial) -> bool:
        return abs(trial.slope) <= _CURVATURE * abs(start.slope)

    def zoom(best: _Trial, other: _Trial) -> _Trial | None:
        for _ in range(_MAX_LINE_SEARCH_TRIALS):
            trial = evaluate_step(
                _cubic_minimum(
                    *sorted((best, other), key=lambda endpoint: endpoint.step)
                )
            )
            if overshoots(trial, best):
                other = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                best, other = trial, (
                    best if trial.slope * (other.step - best.step) >= 0 else other
                )
        return None

    if not start.slope < 0:
        return None
    best = start
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        trial = evaluate_step(step)
        if overshoots(trial, best):
            return zoom(best, trial)
        if satisfies_curvature(trial):
            return trial
        if trial.slope >= 0:
            return zoom(trial, best)
        best, step = trial, step * 1.5
    return None


def _cubic_minimum(left: _Trial, right: _Trial) -> float:
    """Return the step that minimises the cubic interpolant of two trials, clipped to the middle 80% of the interval."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.point.value - left.point.value) / width
    d2 = np.sqrt(max(d1 * d1 - left.slope * right.slope, 0.0))
    step = right.step - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return float(np.clip(step, left.step + 0.1 * width, left.step + 0.9 * width))
