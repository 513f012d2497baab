"""Conversions between Arrow batches and NumPy arrays inside Spark tasks.

A *ragged* array is a flat array with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep slices small: processing text uses tens of times its size in memory.
SLICE_BYTES = 1 << 21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ragged_row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row of a ragged array as float64."""
    return np.bincount(
        offsets_to_row_indices(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def ragged_to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array, viewing uint64 hashes as int64 for Spark compatibility."""
    is_uint64 = isinstance(values, np.ndarray) and values.dtype == np.uint64
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64) if is_uint64 else values
    )


def list_array_to_ragged(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, which must not contain nulls."""
    return np.asarray(pc.list_flatten(list_array)), sizes_to_offsets(
        np.asarray(pc.list_value_length(list_array))
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return ragged_to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def iter_row_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a ragged array into contiguous row slices of at most ``target_size`` values plus one row."""
    start_rows = np.unique(offsets[:-1] // target_size, return_index=True)[1].tolist()
    return (
        slice(*row_range) for row_range in pairwise([*start_rows, len(offsets) - 1])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_row_slices(
        sizes_to_offsets(np.asarray(pc.binary_length(texts))), SLICE_BYTES
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, regardless of the session's batch size."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_text_slices(batch["text"]))


def group_by_min_size(
    items: Iterable, min_size: int, get_size: Callable[[Any], int] = len
) -> Iterator[list]:
    """Yield groups of consecutive items once their total size reaches ``min_size``. The last group may be smaller."""
    group, group_size = [], 0
    for item in items:
        group.append(item)
        group_size += get_size(item)
        if group_size >= min_size:
            yield group
            group, group_size = [], 0
    if group:
        yield group


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
