"""Count near-duplicate links within dense clusters of vectors without pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a common centre are all linked to each other.
The link counts of such a *clique* follow from its size, so the cost is linear in its members rather than quadratic.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reportloom.llm.arrays import ragged_row_sums, matrix_to_list_array
from reportloom.llm.product_quantizer import unit_vectors
from reportloom.llm.rows import stored

# Well above the rounding error of a cosine similarity, so no clique contains a pair just below the threshold.
_MARGIN = 1e-9


def find_cliques(
    candidates: DataFrame, is_sampled: Column, threshold: float
) -> DataFrame:
    """Return each clique member's ``node``, ``clique`` (the minimum node) and ``links`` (the other members' row count).

    ``candidates`` has the ``node``, ``copies`` and ``vector`` of every node near each dense cluster (``crowd``).
    Centres are estimated from the rows matching ``is_sampled``, which must be few per cluster. A node near several
    centres is assigned to the cluster with the smallest id.
    """
    sample = candidates.where(is_sampled).select("crowd", "vector")
    centres = stored(
        sample.groupBy("crowd").applyInArrow(
            _median_direction, "crowd long, centre array<double>"
        )
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN

    @arrow_udf("boolean")
    def is_near(vectors: pa.Array, centre_vectors: pa.Array) -> pa.Array:
        (left, offsets), (right, _) = unit_vectors(vectors), unit_vectors(
            centre_vectors
        )
        return pa.array(ragged_row_sums(left * right, offsets) >= min_cosine)

    near_centre = candidates.join(centres, "crowd").where(is_near("vector", "centre"))
    members = stored(
        near_centre.groupBy("node", "copies").agg(F.min("crowd").alias("crowd"))
    )
    cliques = stored(
        members.groupBy("crowd").agg(
            F.min("node").alias("clique"), F.sum("copies").alias("rows")
        )
    )
    return stored(
        members.join(cliques, "crowd").selectExpr(
            "node", "clique", "rows - copies AS links"
        )
    )


def _median_direction(crowd: pa.Table) -> pa.Table:
    """Return the cluster's median direction, which is robust to outliers, or no rows if the median is zero."""
    median = np.median(
        unit_vectors(crowd["vector"])[0].reshape(len(crowd), -1), axis=0, keepdims=True
    )
    return pa.table(
        {"crowd": crowd["crowd"][:1], "centre": matrix_to_list_array(median)}
    ).filter(median.any(axis=1))
