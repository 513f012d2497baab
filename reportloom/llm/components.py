"""Connected components by iterative graph contraction within partitions, until no edges remain.

Each task finds the local components of its edges and labels each with a random member. Local components that share
a node are connected in the next round. The number of rounds is logarithmic, and the edges of a high-degree node
never have to be collected in one task.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from reportloom.llm.arrays import group_by_min_size, mix64
from reportloom.llm.rows import stored

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``root`` for every endpoint of the materialized ``(node, other)`` edges.

    Nodes in the same component have the same root.
    """
    rounds: list[DataFrame] = []
    while edge_count := edges.count():
        contract = partial(
            _contract_edges, seed=len(rounds), at_once=2 * links_per_task
        )
        partitioned = edges.select("node", "other").repartition(
            math.ceil(edge_count / links_per_task)
        )
        local_components = stored(
            partitioned.mapInArrow(contract, "node long, part long")
        )
        round_roots = stored(
            local_components.groupBy("node").agg(F.min("part").alias("root"))
        )
        rounds.append(round_roots)
        overlaps = local_components.join(round_roots, "node").where(
            col("part") != col("root")
        )
        edges = stored(
            overlaps.select(
                col("part").alias("node"), col("root").alias("other")
            ).distinct()
        )

    roots = rounds.pop() if rounds else edges.select("node", col("other").alias("root"))
    for previous_roots in reversed(rounds):
        resolved = with_roots(previous_roots.toDF("start", "node"), roots)
        roots = stored(resolved.select(col("start").alias("node"), "root"))
    return roots


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``. An isolated node is its own root."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def with_component_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``, the minimum id per ``root``, and ``kept``, which flags the rows with that id."""
    df = stored(df)
    # Spark's skew join optimization applies only if neither side comes directly from an aggregation.
    min_ids = stored(df.groupBy("root").agg(F.min(id_col).alias("component_id")))
    return df.join(min_ids, "root").withColumn(
        "kept", col(id_col).eqNullSafe(col("component_id"))
    )


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent


def _contract_edges(
    batches: Iterable[pa.RecordBatch], seed: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    salt = mix64(np.array([seed], np.int64)).view(np.int64)
    for edges in map(pa.Table.from_batches, group_by_min_size(batches, at_once)):
        endpoints = np.concatenate([edges["node"], edges["other"]])
        _, first_indices, ranks = np.unique(
            mix64(endpoints ^ salt), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "part": nodes[
                    label_local_components(len(nodes), *ranks.reshape(2, -1))
                ],
            }
        )
