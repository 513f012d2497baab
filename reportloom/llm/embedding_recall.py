"""Calibrate the embedding index's search radius by measuring recall against brute force.

A link (a near-duplicate pair) is missed if it crosses a boundary between lists so steeply that neither endpoint
probes the other's list, or if it is parallel to a vector's quantisation error, so that the PQ distance is too large.
Both depend on its *alignment*: the cosine between the pair's difference vector and a given direction. Allowing for
an alignment of 1 guarantees full recall. That is wasteful in high dimensions, where real links are nearly orthogonal
to any fixed direction, to a degree that depends on the data.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportloom.llm.arrays import group_by_min_size, list_array_to_matrix
from reportloom.llm.product_quantizer import ProductQuantizer, cosine_similarities

# Rounding tolerance for distances summed in float32 and quantisation errors stored in float16.
_DISTANCE_SLACK = 5e-3
# Number of steps in the alignment histogram.
_STEPS = 200
# Minimum alignment allowed for, in standard deviations of a random alignment, even if the queries have few links.
_LEAST_DEVIATIONS = 3
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class SearchParams:
    """Search bounds for finding pairs with a cosine similarity of at least ``threshold``."""

    index: ProductQuantizer
    threshold: float
    alignment: float = 1.0

    @property
    def longest_link(self) -> float:
        return math.sqrt(2 - 2 * self.threshold) + _DISTANCE_SLACK

    @property
    def probing_reach(self) -> float:
        return self.alignment * self.longest_link

    def candidates(self, codes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs between encoded vectors (rows) and exact points (columns)."""
        errors = codes["error"].astype(np.float32)
        max_distance = self.longest_link
        limits = (
            errors**2 + max_distance**2 + 2 * self.alignment * errors * max_distance
        )
        return self.index.asymmetric_distances(codes, points) <= limits[:, None]

    def alignments_needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum alignment at which each left-right pair is compared, whichever side is encoded."""
        min_radius = self.index.reach_to_meet(left, right)
        for to_encode, exact, orient in (
            (left, right, np.asarray),
            (right, left, np.transpose),
        ):
            codes = self.index.encode(to_encode, self.index.homes(to_encode))
            errors = codes["error"].astype(np.float32)[:, None].clip(_DISTANCE_SLACK**2)
            excess = (
                self.index.asymmetric_distances(codes, exact)
                - errors**2
                - self.longest_link**2
            )
            min_radius = np.maximum(min_radius, orient(excess / (2 * errors)))
        return min_radius / self.longest_link


def calibrated(
    search: SearchParams, nodes: DataFrame, queries: pa.Table, min_recall: float
) -> SearchParams:
    """Return the narrowest search that reaches ``min_recall`` on the links between a bounded query set and all nodes.

    Both inputs have ``node``, ``space`` and ``vector`` columns, and links exist only within a space. The target must
    be met by both micro-averaged recall (over all links) and macro-averaged recall (over queries with links), so
    that neither dense clusters nor isolated pairs can mask low recall on the other.
    """
    broadcast_queries = nodes.sparkSession.sparkContext.broadcast(queries)
    count_links = partial(_count_links_by_step, search=search, shared=broadcast_queries)
    partial_counts = nodes.select("node", "space", "vector").mapInArrow(
        count_links, "cell long, links long"
    )
    link_counts = (
        partial_counts.groupBy("cell").agg(F.sum("links").alias("links")).toArrow()
    )
    broadcast_queries.unpersist()

    histogram = np.zeros((len(queries), _STEPS + 1))
    histogram.flat[np.asarray(link_counts["cell"])] = link_counts["links"]
    cumulative = histogram[histogram.any(axis=1)].cumsum(axis=1)
    below_target = [
        (totals := curves.sum(axis=0)) < min_recall * totals[-1]
        for curves in (cumulative, cumulative / cumulative[:, -1:])
    ]
    min_alignment = _LEAST_DEVIATIONS / math.sqrt(search.index.dims)
    return replace(
        search,
        alignment=min(
            max(np.logical_or(*below_target).sum() / _STEPS, min_alignment), 1.0
        ),
    )


def _count_links_by_step(
    batches: Iterable[pa.RecordBatch], search: SearchParams, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse histogram of true links by query and required alignment step, with ``cell`` as the flat index."""
    queries: pa.Table = shared.value
    spaces = np.asarray(queries["space"])
    query_nodes = np.asarray(queries["node"])
    histogram = np.zeros((len(queries), _STEPS + 1), np.int64)
    for table in map(
        pa.Table.from_batches, group_by_min_size(batches, 16 * _ROWS_PER_BATCH)
    ):
        for space in np.intersect1d(spaces, table["space"]):
            query_indices = np.flatnonzero(spaces == space)
            vectors = queries["vector"].take(query_indices)
            space_rows = table.filter(np.asarray(table["space"]) == space)
            for block in space_rows.combine_chunks().to_batches(_ROWS_PER_BATCH):
                is_link = (
                    cosine_similarities(
                        list_array_to_matrix(vectors),
                        list_array_to_matrix(block["vector"]),
                    )
                    >= search.threshold
                )
                is_link &= query_nodes[query_indices, None] != np.asarray(block["node"])
                if (has_links := is_link.any(axis=1)).any():
                    is_matched = is_link.any(axis=0)
                    endpoints = map(
                        search.index.points,
                        (vectors.filter(has_links), block["vector"].filter(is_matched)),
                    )
                    query, row = np.nonzero(is_link[has_links][:, is_matched])
                    steps = np.ceil(
                        search.alignments_needed(*endpoints)[query, row].clip(0, 1)
                        * _STEPS
                    ).astype(int)
                    np.add.at(histogram, (query_indices[has_links][query], steps), 1)
    cells = np.flatnonzero(histogram)
    yield pa.record_batch({"cell": cells, "links": histogram.flat[cells]})
