"""Inverted lists of product-quantised residuals (Jégou, Douze and Schmid, 2011).

The coarse quantiser is an inverted multi-index, with a codebook for each half of a vector and a list for each pair of
centroids (Babenko and Lempitsky, 2012). A bounded sample can therefore train millions of lists, which stay short as
the collection grows. A residual's norm is stored separately from its direction codes, so dense clusters get the same
relative precision as other regions. All distances are between unit vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reportloom.llm.arrays import (
    sizes_to_offsets,
    list_array_to_ragged,
    offsets_to_row_indices,
    ragged_row_sums,
)

# Distances between unrelated vectors vary less in higher dimensions, so coarser codes are enough to separate them.
SUBSPACE_DIMS = 4
WIDE_SUBSPACE_DIMS = 8
WIDE_FROM_DIMS = 256
CODES_PER_SUBSPACE = 256

_POINTS_PER_CENTROID = 8
_KMEANS_ROUNDS = 8
_POINTS_PER_BATCH = 2048
# Small enough for a lookup table and its running sums to stay in the CPU cache.
_POINTS_PER_TABLE = 64
# Dot products of multiples of this step are exact in float64, so all tasks agree regardless of summation order.
_GRID_STEP = 2.0**-20


@dataclass(frozen=True)
class ProductQuantizer:
    """A quantiser with ``coarse`` (half, centroid, dimension) and ``fine`` (subspace, code, dimension) codebooks."""

    coarse: np.ndarray
    fine: np.ndarray

    @classmethod
    def fit(
        cls, sample: pa.ChunkedArray, num_lists: int, min_distance: float
    ) -> "ProductQuantizer":
        """Train about ``num_lists`` lists, or as many as the shuffled sample of finite, non-zero vectors supports.

        Initial centroids are more than ``min_distance`` apart. Otherwise, a cluster of near-duplicates would get
        lists in proportion to its size, and each of its members would have to probe all of them.
        """
        dims = np.median(np.diff(list_array_to_ragged(sample)[1]))
        subspace_dims = WIDE_SUBSPACE_DIMS if dims >= WIDE_FROM_DIMS else SUBSPACE_DIMS
        points = _unit_points(
            sample, 2 * subspace_dims * math.ceil(dims / (2 * subspace_dims))
        )
        centroids_per_half = max(
            1, min(math.ceil(math.sqrt(num_lists)), len(points) // _POINTS_PER_CENTROID)
        )
        initial_centroids = _select_initial_centroids(
            points, centroids_per_half, min_distance
        )
        coarse = np.stack(
            list(map(_kmeans, np.hsplit(points, 2), np.hsplit(initial_centroids, 2)))
        )
        subsample = points[: CODES_PER_SUBSPACE * _POINTS_PER_CENTROID]
        directions, _ = _normalise_rows(
            subsample - _decode_codes(_encode_points(subsample, coarse), coarse)
        )
        subspaces = np.hsplit(directions, points.shape[1] // subspace_dims)
        return cls(
            coarse,
            np.stack(
                [
                    _kmeans(subspace, subspace[:CODES_PER_SUBSPACE])
                    for subspace in subspaces
                ]
            ),
        )

    def points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _unit_points(vectors, self.dims)

    @property
    def dims(self) -> int:
        return 2 * self.coarse.shape[2]

    @property
    def list_count(self) -> int:
        return self.coarse.shape[1] ** 2

    def lists_to_probe(
        self, points: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest (*home*) list, and the lists to probe as ragged values and offsets.

        A point probes its home list, and any other list if it is within ``radius / 2`` of the hyperplane bisecting
        the two centroids. For two points within ``radius`` of each other on opposite sides of that hyperplane, the
        one closer to it always meets this condition.
        """
        nearest = []
        excess_sq_dists = []
        centroid_sq_dists = []
        for half, codebook in zip(
            np.hsplit(_round_to_grid(points), 2), _round_to_grid(self.coarse)
        ):
            sq_dists = _squared_distances(half, codebook)
            nearest.append(sq_dists.argmin(axis=1))
            excess_sq_dists.append(sq_dists - sq_dists.min(axis=1, keepdims=True))
            centroid_sq_dists.append(
                _squared_distances(codebook[nearest[-1]], codebook)
            )

        def should_probe(
            excess_sq_dist: np.ndarray, centroid_sq_dist: np.ndarray
        ) -> np.ndarray:
            # The distance to the hyperplane is excess_sq_dist / (2 * sqrt(centroid_sq_dist)).
            return excess_sq_dist**2 <= radius**2 * centroid_sq_dist

        point_idx, upper = np.nonzero(
            should_probe(
                excess_sq_dists[0],
                centroid_sq_dists[0] + centroid_sq_dists[1].max(axis=1, keepdims=True),
            )
        )
        combined_sq_dists = (
            first[point_idx, upper, None] + second[point_idx]
            for first, second in (excess_sq_dists, centroid_sq_dists)
        )
        pair_idx, lower = np.nonzero(should_probe(*combined_sq_dists))
        centroids_per_half = self.coarse.shape[1]
        offsets = sizes_to_offsets(np.bincount(point_idx[pair_idx]))
        return (
            nearest[0] * centroids_per_half + nearest[1],
            upper[pair_idx] * centroids_per_half + lower,
            offsets,
        )

    def detours(
        self, points: np.ndarray, home_ids: np.ndarray, list_ids: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each point (rows) to each list (columns), minus that to its home list."""
        points, home_centroids, list_centroids = map(
            _round_to_grid,
            (points, self._centroids(home_ids), self._centroids(list_ids)),
        )
        return _squared_distances(points, list_centroids) - (
            (points - home_centroids) ** 2
        ).sum(axis=1, keepdims=True)

    def homes(self, points: np.ndarray) -> np.ndarray:
        upper, lower = _encode_points(
            _round_to_grid(points), _round_to_grid(self.coarse)
        ).T
        return upper * self.coarse.shape[1] + lower

    def reach_to_meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each left-right pair, the minimum radius at which one point probes the other's home list."""
        left_ids = self.homes(left)
        right_ids = self.homes(right)
        excess_sq_dists = np.minimum(
            self.detours(left, left_ids, right_ids),
            self.detours(right, right_ids, left_ids).T,
        )
        centroid_sq_dists = _squared_distances(
            *(
                _round_to_grid(self._centroids(home_ids))
                for home_ids in (left_ids, right_ids)
            )
        )
        return excess_sq_dists / np.sqrt(centroid_sq_dists.clip(_GRID_STEP**2))

    @property
    def code_type(self) -> np.dtype:
        """The encoded vector dtype: ``home`` list, residual ``length`` and ``direction``, and quantisation ``error``."""
        return np.dtype(
            [
                ("home", "<i4"),
                ("length", "<f2"),
                ("error", "<f2"),
                ("direction", "u1", (len(self.fine),)),
            ]
        )

    def encode(self, points: np.ndarray, home_ids: np.ndarray) -> np.ndarray:
        residuals = points - self._centroids(home_ids)
        codes = np.zeros(len(points), self.code_type)
        directions, codes["length"] = _normalise_rows(residuals)
        codes["home"], codes["direction"] = home_ids, _encode_points(
            directions, self.fine
        )
        codes["error"] = np.linalg.norm(points - self.decode(codes), axis=1)
        return codes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return self._centroids(codes["home"]) + codes["length"][
            :, None
        ] * _decode_codes(codes["direction"], self.fine)

    def asymmetric_distances(self, codes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return squared distances from encoded vectors (rows) to exact points (columns) via subspace lookup tables."""
        subspace_codes = codes["direction"].T.astype(np.intp, order="C")
        batches = np.array_split(points, len(points) // _POINTS_PER_TABLE + 1)
        dot_products = np.hstack(
            [self._looked_up(subspace_codes, batch) for batch in batches]
        )
        dot_products *= codes["length"].astype(np.float32)[:, None]
        home_ids, inverse = np.unique(codes["home"], return_inverse=True)
        dot_products += (self._centroids(home_ids) @ points.T).take(inverse, axis=0)
        return (
            (self.decode(codes) ** 2).sum(axis=1)[:, None]
            - 2 * dot_products
            + (points**2).sum(axis=1)
        )

    def _looked_up(self, subspace_codes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute dot products between encoded directions and a small batch of points using lookup tables."""
        tables = self.fine @ points.T.copy().reshape(len(self.fine), -1, len(points))
        dot_products, buffer = np.zeros(
            (2, subspace_codes.shape[1], len(points)), np.float32
        )
        for table, codes in zip(tables, subspace_codes):
            dot_products += table.take(codes, axis=0, out=buffer, mode="clip")
        return dot_products

    def _centroids(self, list_ids: np.ndarray) -> np.ndarray:
        return _decode_codes(
            np.stack(np.divmod(list_ids, self.coarse.shape[1]), axis=1), self.coarse
        )


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities between the rows of two matrices, in double precision."""
    left, right = (
        _rescale_by_power_of_two(
            matrix.astype(np.float64), np.abs(matrix).max(axis=1, keepdims=True)
        )
        for matrix in (left, right)
    )
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalise finite, non-zero vectors and return them as a ragged array in double precision."""
    values, offsets = list_array_to_ragged(vectors)
    row_indices = offsets_to_row_indices(offsets)
    values = _rescale_by_power_of_two(
        values.astype(np.float64),
        np.maximum.reduceat(np.abs(values), offsets[:-1])[row_indices],
    )
    return values / np.sqrt(ragged_row_sums(values**2, offsets))[row_indices], offsets


def _rescale_by_power_of_two(values: np.ndarray, max_abs: np.ndarray) -> np.ndarray:
    """Rescale by a power of two, which preserves precision, so that squaring does not overflow or underflow."""
    return np.ldexp(values, -np.frexp(max_abs)[1])


def _unit_points(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Normalise, then pad or truncate to ``dims``. Truncation only reduces distances, so no candidate is lost."""
    values, offsets = unit_vectors(vectors)
    row_indices = offsets_to_row_indices(offsets)
    col_indices = np.arange(len(values)) - offsets[row_indices]
    points = np.zeros((len(vectors), dims), np.float32)
    in_bounds = col_indices < dims
    points[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return points


def _normalise_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their original norms. Zero rows are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _round_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values.astype(np.float64) / _GRID_STEP) * _GRID_STEP


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _encode_points(points: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            _find_nearest_centroids(subvectors, codebook)
            for subvectors, codebook in zip(
                np.hsplit(points, len(codebooks)), codebooks
            )
        ],
        axis=1,
    )


def _decode_codes(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    return codebooks[np.arange(len(codebooks)), codes].reshape(len(codes), -1)


def _select_initial_centroids(
    points: np.ndarray, count: int, min_distance: float
) -> np.ndarray:
    """Select up to ``count`` points in input order, skipping any within ``min_distance`` of a selected point."""
    centroids = points[:1]
    for point in points[1:]:
        if len(centroids) == count:
            break
        if np.linalg.norm(centroids - point, axis=1).min() > min_distance:
            centroids = np.vstack([centroids, point])
    return centroids


def _kmeans(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Run Lloyd's k-means algorithm with ``starts`` as the initial centroids."""
    centroids = starts.copy()
    for _ in range(_KMEANS_ROUNDS):
        nearest = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(nearest, dimension, len(centroids)) for dimension in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
