"""Sorted array intersection by galloping (exponential) search, whose cost scales with the shorter array."""

from __future__ import annotations

import numpy as np

# The shorter array is split into lanes of this many values. Each vectorized step searches for one value per lane.
_LANE_VALUES = 8


def intersect(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common values in each of two strictly increasing arrays."""
    if len(left) > len(right):
        return intersect(right, left)[::-1]
    right_indices = np.empty(len(left), np.intp)
    cursors = np.zeros(len(left[::_LANE_VALUES]), np.intp)
    for step in range(min(_LANE_VALUES, len(left))):
        targets = left[step::_LANE_VALUES]
        right_indices[step::_LANE_VALUES] = cursors = galloping_search(
            right, targets, cursors[: len(targets)]
        )
    matches = np.flatnonzero(right.take(right_indices, mode="clip") == left)
    return matches, right_indices[matches]


def galloping_search(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the index of the first value >= each target, at or after its start, or ``len(values)`` if there is none.

    Each search doubles its step size until it overshoots, then binary-searches the last interval.
    """
    low, high = starts.copy(), starts.copy()
    galloping = np.flatnonzero(high < len(values))
    step = 1
    while len(galloping := galloping[values[high[galloping]] < targets[galloping]]):
        low[galloping] = high[galloping] + 1
        high[galloping] = np.minimum(high[galloping] + step, len(values))
        galloping = galloping[high[galloping] < len(values)]
        step = 2 * step

    bisecting = np.flatnonzero(low < high)
    while len(bisecting):
        middle = (low[bisecting] + high[bisecting]) >> 1
        below_target = values[middle] < targets[bisecting]
        low[bisecting[below_target]], high[bisecting[~below_target]] = (
            middle[below_target] + 1,
            middle[~below_target],
        )
        bisecting = bisecting[low[bisecting] < high[bisecting]]
    return low
