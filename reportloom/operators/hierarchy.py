"""Resolve root ancestors in parent-child hierarchies of any depth."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    ifnull,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from reportloom.session import staged

log = logging.getLogger(__name__)


def resolve_root_ancestors(
    nodes: DataFrame, group_col: str, node_col: str, parent_col: str
) -> DataFrame:
    """Compute ``top_id``, ``depth`` and ``link_state`` for each node. Nodes must be unique within ``group_col``.

    The state is "rooted" if the chain ends at a node without a parent, "dangling" if it ends at one
    whose parent is unknown, and "loop", with a null ``top_id``, if it enters a cycle.

    Uses pointer jumping: each iteration points every unresolved node at its ancestor's ancestor, so a chain of depth
    d takes about log2(d) joins. If an iteration resolves nothing, only cyclic chains remain. Each iteration is
    materialized, which truncates the lineage and lets adaptive execution split partitions skewed by a shared ancestor.
    """
    edges = staged(
        nodes.select(group_col, node_col, nullif(parent_col, lit(""))).toDF(
            "family", "node", "parent"
        )
    )
    frontier = staged(_init_ancestors(edges))
    resolved_batches: list[DataFrame] = []
    is_resolved = isnotnull("state")
    while True:
        all_nodes = reduce(DataFrame.union, [*resolved_batches, frontier])
        resolved_count, frontier_count = frontier.select(
            count("state"), count("*")
        ).first()
        log.info(
            "parent links: pass %d settled %d of %d open nodes",
            len(resolved_batches) + 1,
            resolved_count,
            frontier_count,
        )
        if resolved_count in (0, frontier_count):
            break
        resolved_batches.append(frontier.where(is_resolved))
        frontier = staged(_jump_pointers(frontier.where(~is_resolved), all_nodes))
    return all_nodes.select(
        col("family").alias(group_col),
        col("node").alias(node_col),
        when(is_resolved, col("ancestor")).alias("top_id"),
        when(is_resolved, col("depth")).cast("int").alias("depth"),
        ifnull("state", lit("loop")).alias("link_state"),
    )


def _init_ancestors(edges: DataFrame) -> DataFrame:
    """Initialize each node's ancestor to its parent. A node with no known parent is resolved as its own root."""
    known_nodes = edges.select(
        "family", col("node").alias("parent"), lit(True).alias("is_known")
    )
    parent_exists = isnotnull("is_known")
    return edges.join(known_nodes, ["family", "parent"], "left").select(
        "family",
        "node",
        when(parent_exists, col("parent")).otherwise(col("node")).alias("ancestor"),
        parent_exists.cast("bigint").alias("depth"),
        when(isnull("parent"), "rooted")
        .when(~parent_exists, "dangling")
        .alias("state"),
    )


def _jump_pointers(unresolved_nodes: DataFrame, all_nodes: DataFrame) -> DataFrame:
    ancestors = all_nodes.toDF(
        "family", "ancestor", "next_ancestor", "further", "next_state"
    )
    return unresolved_nodes.join(ancestors, ["family", "ancestor"]).select(
        "family",
        "node",
        col("next_ancestor").alias("ancestor"),
        (col("depth") + col("further")).alias("depth"),
        col("next_state").alias("state"),
    )
