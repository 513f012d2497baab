"""Compressing vectors to a byte per part, with codebooks fitted to all of them in exact integer arithmetic.

Each part's distances to a few fixed pivots are computed once and stored beside it. Every round of Lloyd's algorithm
then assigns the parts by ``pivot_search``, and each task returns one sum per entry, so nothing but codebooks crosses
the network. Integer sums are the same in any order, so the result does not depend on partitioning or retries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    forall,
    lit,
    size,
    struct,
    try_sum,
)

from reportloom.functions.common import alias_columns, column
from reportloom.llm.arrays import (
    list_array_to_ragged,
    offsets_to_row_indices,
    list_array_to_matrix,
    matrix_to_list_array,
)
from reportloom.llm.pivot_search import (
    NearestResult,
    PivotTable,
    choose_pivots,
    pivot_distances,
)
from reportloom.llm.rows import scratch_space, stored

MAX_ENTRIES = 256

_ENCODED_SCHEMA = "code binary, error long, evaluations long"


@dataclass(frozen=True)
class CompressedVectors:
    """``codebooks`` holds integers, in units of ``1 / scale``, by part, entry and position within the part.

    ``codes`` has, per vector, its ``vec_id`` and ``label``, its ``code`` of one byte per part, the squared distance
    from its entries as ``error``, and the exact distances that its last assignment took as ``evaluations``.
    """

    codebooks: np.ndarray
    scale: int
    codes: DataFrame

    def with_label_errors(self) -> DataFrame:
        """``codes`` with the ``label_error`` of all with the same label, nulls together; null if it overflows."""
        # Inside a struct, the null label joins with itself.
        labelled = self.codes.withColumn("group", struct("label"))
        totals = stored(
            labelled.groupBy("group").agg(try_sum("error").alias("label_error"))
        )
        return labelled.join(totals, "group").drop("group")

    def decoded(self, code: Column | str) -> Column:
        """The vector that a code stands for, padding included; null for a null code."""
        values = self.codebooks / self.scale

        @arrow_udf("array<double>")
        def decode(codes: pa.Array) -> pa.Array:
            parts = np.arange(len(values))
            vectors = (
                own and values[parts, np.frombuffer(own, np.uint8)].ravel()
                for own in codes.to_pylist()
            )
            return pa.array(vectors, pa.list_(pa.float64()))

        return decode(code)


@dataclass(frozen=True)
class QuantizationGrid:
    """How vectors become ``parts`` runs of ``width`` integers."""

    parts: int
    width: int
    scale: int

    def integers(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """By vector, part and position."""
        values, bounds = list_array_to_ragged(vectors)
        owners = offsets_to_row_indices(bounds)
        dims = self.parts * self.width
        largest = math.isqrt(np.iinfo(np.int64).max // dims) // 2 - 1
        points = np.zeros((len(vectors), dims), np.int64)
        clamped = values.clip(-largest / self.scale, largest / self.scale)
        points[owners, np.arange(len(values)) - bounds[owners]] = np.floor(
            clamped * self.scale
        )
        return points.reshape(len(vectors), self.parts, self.width)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    rounds: int = 4,
    scale: int = 1024,
    pivots: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> CompressedVectors:
    """Fit a codebook to each of the vectors' ``parts`` equal parts, and code every vector.

    A component ``x`` becomes ``floor(scale * x)``. The codebooks start as the ``entries`` vectors with the smallest
    ids, or as all if there are fewer. Each of the ``rounds`` assigns every part to its nearest entry, the first of
    equally near ones, and moves each entry to the floor of its parts' mean; unused entries stay. ``pivots`` bears on
    the cost alone.

    Rows whose vector is null, or holds anything null or not finite, are left out; without others, codes and
    codebooks are empty. Vectors are padded with zeros to the longest, and on to a multiple of ``parts``. Components
    are clamped where an error could overflow a long, which for the defaults and 64 dimensions is beyond 185,000.
    Repeated rows each count and get a code. Null ids come last, and the vectors themselves order equal ids.
    """
    if min(parts, entries, scale, pivots) < 1 or entries > MAX_ENTRIES:
        raise ValueError(
            f"parts, entries, scale and pivots must be positive, and entries at most {MAX_ENTRIES}"
        )
    vector = column(vector_col).cast("array<double>")
    label = column(label_col) if label_col else lit(None).cast("int")
    columns = {"vec_id": column(id_col).cast("long"), "label": label, "vector": vector}
    # NaN is above infinity, and a null component makes the condition null.
    rows = vectors.select(alias_columns(columns)).where(
        forall("vector", lambda x: F.abs(x) < math.inf)
    )
    names = rows.drop("vector").schema.toDDL()

    longest = rows.agg(F.max(size("vector"))).first()[0]
    if longest is None:
        nothing = vectors.sparkSession.createDataFrame(
            [], f"{names}, {_ENCODED_SCHEMA}"
        )
        return CompressedVectors(np.zeros((parts, 0, 0), np.int64), scale, nothing)
    grid = QuantizationGrid(parts, max(math.ceil(longest / parts), 1), scale)
    first = rows.orderBy(asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    codebooks = grid.integers(first["vector"]).swapaxes(0, 1).copy()
    fixed = np.stack([choose_pivots(book, pivots) for book in codebooks])

    with scratch_space(vectors.sparkSession) as hold:
        measure = partial(_add_pivot_distances, grid=grid, pivots=fixed)
        measured = hold(
            rows.mapInArrow(
                measure, f"{names}, integers array<int>, to_pivots array<float>"
            )
        )
        for _ in range(rounds):
            codebooks = _update_codebooks(measured, codebooks, fixed)
        code = partial(_encode_batches, tables=list(map(PivotTable, codebooks, fixed)))
        return CompressedVectors(
            codebooks,
            scale,
            stored(measured.mapInArrow(code, f"{names}, {_ENCODED_SCHEMA}")),
        )


def _add_pivot_distances(
    batches: Iterable[pa.RecordBatch], grid: QuantizationGrid, pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = grid.integers(batch["vector"])
        to_pivots = np.hstack(list(map(pivot_distances, points.swapaxes(0, 1), pivots)))
        integers = matrix_to_list_array(points.reshape(len(batch), -1).astype(np.int32))
        named = batch.drop_columns("vector")
        yield named.append_column("integers", integers).append_column(
            "to_pivots", matrix_to_list_array(to_pivots)
        )


def _update_codebooks(
    measured: DataFrame, codebooks: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """The codebooks after one round."""
    add_up = partial(
        _partial_cell_sums, tables=list(map(PivotTable, codebooks, pivots))
    )
    per_task = measured.select("integers", "to_pivots").mapInArrow(
        add_up, "cell long, total long, members long"
    )
    sums = (
        per_task.groupBy("cell")
        .agg(*(F.sum(name).alias(name) for name in ("total", "members")))
        .toArrow()
    )
    moved = codebooks.copy()
    moved.flat[np.asarray(sums["cell"])] = np.asarray(sums["total"]) // np.asarray(
        sums["members"]
    )
    return moved


def _assign_nearest_entries(
    batch: pa.RecordBatch, tables: list[PivotTable]
) -> Iterator[tuple[np.ndarray, NearestResult]]:
    """For each part position, the batch's parts and their nearest entries."""
    points = np.hsplit(
        list_array_to_matrix(batch["integers"]).astype(np.int64), len(tables)
    )
    for table, own, to_pivots in zip(
        tables, points, np.hsplit(list_array_to_matrix(batch["to_pivots"]), len(tables))
    ):
        yield own, table.nearest(np.ascontiguousarray(own), to_pivots)


def _partial_cell_sums(
    batches: Iterable[pa.RecordBatch], tables: list[PivotTable]
) -> Iterator[pa.RecordBatch]:
    """For each ``cell`` of the codebooks that the task's parts fall to, their ``total`` and their number."""
    totals = np.zeros((len(tables), *tables[0].entries.shape), np.int64)
    members = np.zeros_like(totals)
    for batch in filter(len, batches):
        for part, (points, nearest) in enumerate(
            _assign_nearest_entries(batch, tables)
        ):
            np.add.at(totals[part], nearest.entries, points)
            members[part] += np.bincount(nearest.entries, minlength=totals.shape[1])[
                :, None
            ]
    cells = np.flatnonzero(members)
    yield pa.record_batch(
        {"cell": cells, "total": totals.flat[cells], "members": members.flat[cells]}
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tables: list[PivotTable]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries, errors, evaluations = np.stack(
            [nearest for _, nearest in _assign_nearest_entries(batch, tables)], axis=2
        )
        code = pa.array(
            [own.tobytes() for own in entries.astype(np.uint8)], pa.binary()
        )
        found = {
            "code": code,
            "error": errors.sum(axis=1),
            "evaluations": evaluations.sum(axis=1),
        }
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "label": batch["label"], **found}
        )
