"""Exact nearest-centroid assignment for blocks of integer vectors, using the Shallot algorithm (Borgelt, 2020).

For each vector, the algorithm tracks the two nearest centroids, an upper bound on the distance to the nearest, and
a lower bound on the distance to any other. No distances are computed while these bounds do not overlap. Otherwise
the search starts from the closer of the two centroids and scans its neighbours in order of distance. It stops at a
search radius that shrinks whenever a closer second-nearest centroid is found.

Only the bounds use floating point, and they are always conservative. Candidates that are not pruned are compared
in integer arithmetic, so the result matches a brute-force search, including tie-breaking.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Well above the rounding error that a bound can accumulate in one iteration.
_RELATIVE_TOLERANCE = 1e-9


def to_exact_integers(values: np.ndarray) -> np.ndarray:
    """Cast integer-valued rows to int64, or to Python ints if a squared distance could overflow int64."""
    max_abs = max(
        abs(int(extreme)) for extreme in (values.min(initial=0), values.max(initial=0))
    )
    if 4 * max_abs**2 * values.shape[1] < 1 << 63:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)


def _sqrt_upper_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists.astype(float)) * (1 + _RELATIVE_TOLERANCE)


def _sqrt_lower_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists.astype(float)) * (1 - _RELATIVE_TOLERANCE)


class Centroids:
    """Centroids for one iteration, each with its shift (``moves``) and ``neighbours`` sorted by distance (``gaps``)."""

    def __init__(self, points: np.ndarray, before: Centroids | None = None):
        self.points = to_exact_integers(points)
        self.moves = _sqrt_upper_bound(
            squared_distances(self.points, before.points if before else self.points)
        )
        pairwise_dists = np.array(
            [
                _sqrt_lower_bound(squared_distances(self.points, point))
                for point in self.points
            ]
        )
        np.fill_diagonal(pairwise_dists, np.inf)
        self.neighbours = np.argsort(pairwise_dists, axis=1, kind="stable").astype(
            np.int32
        )
        self.gaps = np.take_along_axis(pairwise_dists, self.neighbours, axis=1)

    def __len__(self) -> int:
        return len(self.points)

    def others_moves(self) -> np.ndarray:
        """Return, for each centroid, the maximum shift of any other centroid."""
        second_max_shift, max_shift = np.sort(np.append(self.moves, 0))[-2:]
        return np.where(self.moves == max_shift, second_max_shift, max_shift)


@dataclass
class Bounds:
    """Centroid assignments and distance bounds for a block of vectors, carried between iterations."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n_vectors: int) -> Bounds:
        return cls(
            np.zeros(n_vectors, np.int32),
            np.ones(n_vectors, np.int32),
            np.full(n_vectors, np.inf),
            np.zeros(n_vectors),
        )


def update_assignments(
    vectors: np.ndarray, bounds: Bounds, centroids: Centroids
) -> int:
    """Update the previous iteration's ``bounds`` in place for the new centroids. Return the number of distances computed.

    Ties go to the centroid with the lowest index.
    """
    if len(centroids) == 1:
        return 0
    bounds.upper = (bounds.upper + centroids.moves[bounds.nearest]) * (
        1 + _RELATIVE_TOLERANCE
    )
    bounds.lower = np.maximum(
        bounds.lower - centroids.others_moves()[bounds.nearest], 0
    ) * (1 - _RELATIVE_TOLERANCE)
    prune_threshold = np.maximum(bounds.lower, centroids.gaps[bounds.nearest, 0] / 2)

    candidate_rows = np.flatnonzero(bounds.upper >= prune_threshold)
    nearest_sq_dists = squared_distances(
        vectors[candidate_rows], centroids.points[bounds.nearest[candidate_rows]]
    )
    bounds.upper[candidate_rows] = _sqrt_upper_bound(nearest_sq_dists)
    needs_search = bounds.upper[candidate_rows] >= prune_threshold[candidate_rows]
    rows = candidate_rows[needs_search]

    top_two, sq_dists, n_distances = _search(
        vectors[rows],
        bounds.nearest[rows],
        nearest_sq_dists[needs_search],
        bounds.second[rows],
        centroids,
    )
    bounds.nearest[rows], bounds.second[rows] = top_two
    bounds.upper[rows], bounds.lower[rows] = _sqrt_upper_bound(
        sq_dists[0]
    ), _sqrt_lower_bound(sq_dists[1])
    return len(candidate_rows) + n_distances


def _search(
    vectors: np.ndarray,
    nearest: np.ndarray,
    nearest_sq_dists: np.ndarray,
    second: np.ndarray,
    centroids: Centroids,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find the two nearest centroids for each vector.

    Return their indices and squared distances, both with shape (2, n), and the number of distances computed.
    """
    top_two = np.stack([nearest, second])
    sq_dists = np.stack(
        [nearest_sq_dists, squared_distances(vectors, centroids.points[second])]
    )

    def sort_top_two(rows: np.ndarray) -> None:
        swap_on_tie = (sq_dists[1, rows] == sq_dists[0, rows]) & (
            top_two[1, rows] < top_two[0, rows]
        )
        swap_rows = rows[(sq_dists[1, rows] < sq_dists[0, rows]) | swap_on_tie]
        top_two[:, swap_rows], sq_dists[:, swap_rows] = (
            top_two[::-1, swap_rows],
            sq_dists[::-1, swap_rows],
        )

    active_rows = np.arange(len(vectors))
    n_distances = len(vectors)
    sort_top_two(active_rows)
    centre = top_two[0].copy()
    centre_dists = _sqrt_upper_bound(sq_dists[0])
    for rank in range(len(centroids) - 1):
        radius = centre_dists[active_rows] + _sqrt_upper_bound(sq_dists[1, active_rows])
        active_rows = active_rows[centroids.gaps[centre[active_rows], rank] <= radius]
        if not len(active_rows):
            break
        candidates = centroids.neighbours[centre[active_rows], rank]
        is_new = (candidates != nearest[active_rows]) & (
            candidates != second[active_rows]
        )
        rows, candidates = active_rows[is_new], candidates[is_new]
        candidate_sq_dists = squared_distances(
            vectors[rows], centroids.points[candidates]
        )
        n_distances += len(rows)

        is_better = (candidate_sq_dists < sq_dists[1, rows]) | (
            candidate_sq_dists == sq_dists[1, rows]
        ) & (candidates < top_two[1, rows])
        rows = rows[is_better]
        top_two[1, rows], sq_dists[1, rows] = (
            candidates[is_better],
            candidate_sq_dists[is_better],
        )
        sort_top_two(rows)
    return top_two, sq_dists, n_distances
