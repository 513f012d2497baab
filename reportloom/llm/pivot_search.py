"""Exact nearest-neighbour search over a codebook using LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between a point and an entry is at least the difference of their distances
to any *pivot*. Entries are evaluated in order of this lower bound until it exceeds the best distance found so far.
"""

from typing import NamedTuple

import numpy as np

# Pivot distances are stored as float32. This tolerance, relative to the largest distance, covers the rounding error.
_ROUNDING_TOLERANCE = 1e-6
_POINTS_PER_BATCH = 256
_ENTRIES_PER_BATCH = 24


class NearestResult(NamedTuple):
    """Each point's nearest entry (lowest index on ties), squared distance and number of distance evaluations."""

    entries: np.ndarray
    errors: np.ndarray
    evaluations: np.ndarray


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the mean of the points."""
    pivot_indices = []
    min_distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
    for _ in range(count):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[pivot_indices[-1]], axis=1)
        )
    return points[pivot_indices]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point (rows) to each pivot (columns)."""
    return np.sqrt(
        np.stack([_squared_norms(points - pivot) for pivot in pivots], axis=1)
    ).astype(np.float32)


class PivotTable:
    """A codebook of integer ``entries`` with precomputed pivot distances."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray) -> None:
        self.entries = entries
        self.from_pivots = np.ascontiguousarray(pivot_distances(entries, pivots).T)

    def nearest(self, points: np.ndarray, pivot_dists: np.ndarray) -> NearestResult:
        """Find the nearest entry for each of one or more integer points, given their :func:`pivot_distances`."""
        batches = (
            slice(start, start + _POINTS_PER_BATCH)
            for start in range(0, len(points), _POINTS_PER_BATCH)
        )
        return NearestResult(
            *map(
                np.concatenate,
                zip(
                    *(
                        self._search(points[batch], pivot_dists[batch])
                        for batch in batches
                    )
                ),
            )
        )

    def _search(self, points: np.ndarray, pivot_dists: np.ndarray) -> NearestResult:
        """Run a vectorised search for all points, evaluating candidate entries in batches of increasing size."""
        bounds, order = _sort_bounds(self._lower_bounds(pivot_dists))
        active, offset = np.arange(len(points)), 0
        best = NearestResult(
            *np.array([[0], [np.iinfo(np.int64).max], [0]]).repeat(len(points), axis=1)
        )
        # The path via a pivot bounds every distance. If its square fits in int32, that type is exact and faster.
        dtype = (
            np.int32 if pivot_dists.max() + self.from_pivots.max() < 2**15 else np.int64
        )
        points = points.astype(dtype)
        codebook = self.entries.astype(dtype)
        point_sq_norms = _squared_norms(points)
        entry_sq_norms = _squared_norms(codebook)
        while offset < len(self.entries) and len(active):
            # Include entries whose bound equals the best distance, since they may tie and have a lower index.
            active = active[bounds[active, offset] <= np.sqrt(best.errors[active])]
            candidates = order[
                active, offset : offset + min(offset + 1, _ENTRIES_PER_BATCH)
            ]
            # Intermediate terms may overflow and wrap around, but the sum fits, so the result is still exact.
            dot_products = np.einsum(
                "ptj,pj->pt", codebook.take(candidates, axis=0), points[active]
            )
            errors = (
                point_sq_norms[active, None]
                + entry_sq_norms.take(candidates)
                - 2 * dot_products
            )
            _update_nearest(best, active, candidates, errors)
            best.evaluations[active] = offset = offset + candidates.shape[1]
        return best

    def _lower_bounds(self, pivot_dists: np.ndarray) -> np.ndarray:
        bounds, diffs = np.zeros((2, len(pivot_dists), len(self.entries)), np.float32)
        for point_dists, entry_dists in zip(pivot_dists.T, self.from_pivots):
            np.subtract(point_dists[:, None], entry_dists, out=diffs)
            np.maximum(bounds, np.abs(diffs, out=diffs), out=bounds)
        return bounds - _ROUNDING_TOLERANCE * np.maximum(
            pivot_dists.max(axis=1, keepdims=True), self.from_pivots.max()
        )


def _sort_bounds(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bounds in ascending order, slightly rounded down, with the matching entry indices.

    Non-negative floats sort in the same order as their bit patterns. Packing the entry index into the lowest bits
    allows a plain sort to replace a much slower argsort.
    """
    index_mask = (1 << (bounds.shape[1] - 1).bit_length()) - 1
    keys = np.maximum(bounds.view(np.int32), 0) & ~index_mask | np.arange(
        bounds.shape[1], dtype=np.int32
    )
    keys.sort(axis=1)
    return (keys & ~index_mask).view(np.float32), (keys & index_mask).astype(np.intp)


def _update_nearest(
    best: NearestResult, points: np.ndarray, candidates: np.ndarray, errors: np.ndarray
) -> None:
    """Update ``best`` in place for points with a closer candidate, breaking ties by lowest entry index."""
    may_improve = (errors <= best.errors[points, None]).any(axis=1)
    points = points[may_improve]
    errors = np.hstack([best.errors[points, None], errors[may_improve]])
    entries = np.hstack([best.entries[points, None], candidates[may_improve]])
    best.errors[points] = min_errors = errors.min(axis=1)
    best.entries[points] = np.where(
        errors == min_errors[:, None], entries, np.iinfo(entries.dtype).max
    ).min(axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", vectors, vectors)
