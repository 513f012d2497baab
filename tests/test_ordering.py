"""Compare skew-resistant operators with standard window functions, with one hot key holding half of the rows."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last, row_number, spark_partition_id, zeroifnull

from reportloom.operators import ordering
from reportloom.operators.hierarchy import resolve_root_ancestors
from tests.brute_force.analysis import find_root
from tests.compare import assert_rows


def ordered_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture
def rows(spark, with_settings):
    """Configure many shuffle partitions and return a skewed DataFrame with null keys, tied times and sparse values."""
    with_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    rng, num_rows = random.Random(2), 3000
    columns = {
        "key": [
            rng.choice(["hot", "hot", "hot", None, "b", f"k{rng.randrange(200)}"])
            for _ in range(num_rows)
        ],
        "time": [rng.choice([0, 0, rng.randrange(50)]) for _ in range(num_rows)],
        "id": rng.sample(range(num_rows), num_rows),
        "value": [
            rng.randint(-9, 9) if rng.random() < 0.01 else None for _ in range(num_rows)
        ],
    }
    return spark.createDataFrame(pa.table(columns))


def test_number_rows(rows):
    expected = rows.withColumn("n", row_number().over(ordered_window()))
    assert_rows(
        ordering.number_rows(rows, ["key"], ["time", "id"], "n"), expected.collect()
    )


def test_running_sum(rows):
    expected = rows.withColumn("sum", zeroifnull(F.sum("value").over(ordered_window())))
    assert_rows(
        ordering.running_sum(rows, ["key"], ["time", "id"], "value", "sum"),
        expected.collect(),
    )


def test_previous_value_propagates_across_all_null_partitions(rows):
    preceding_window = ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.withColumn("last", last("value", True).over(preceding_window))
    assert_rows(
        ordering.previous_value(rows, ["key"], ["time", "id"], "value", "last"),
        expected.collect(),
    )


def test_trailing_aggregate_spans_bucket_boundaries(rows):
    expected = rows.withColumn(
        "sum", F.sum("id").over(ordered_window().rowsBetween(-3, -1))
    )
    assert_rows(
        ordering.trailing_aggregate(
            rows, ["key"], ["time", "id"], F.sum("id"), 3, "sum"
        ),
        expected.collect(),
    )


@pytest.mark.parametrize("fold", [ordering.running_sum, ordering.previous_value])
def test_hot_key_is_split_across_partitions(rows, fold):
    result = (
        fold(rows, ["key"], ["time", "id"], "value", "folded")
        .select("folded", spark_partition_id())
        .collect()
    )
    assert (
        max(Counter(partition_id for _, partition_id in result).values())
        < len(result) / 10
    )


def test_chunks_do_not_depend_on_input_partitioning(rows):
    sorted_rows = sorted(rows.select("time", "id").collect())
    expected = [(row.id, i + 1, i // 7 + 1, i % 7) for i, row in enumerate(sorted_rows)]
    for df in (rows.coalesce(1), rows.repartition(5, "value")):
        assert_rows(
            ordering.assign_chunks(df, ["time", "id"], 7).select(
                "id", "row_no", "chunk", "pos"
            ),
            expected,
        )


def test_chunk_size_must_be_positive(rows):
    with pytest.raises(ValueError, match="chunk_size"):
        ordering.assign_chunks(rows, ["id"], 0)


def test_resolve_root_ancestors_handles_deep_chains_high_fanout_and_cycles(spark):
    chain = {f"n{i}": f"n{i - 1}" for i in range(1, 300)}
    graphs = {
        1: {**chain, "n0": None, **{f"leaf{i}": "n7" for i in range(400)}},
        2: {**chain, "n0": "gone"},
        3: {**chain, "n0": "n5", "self": "self", "alone": ""},
    }
    edges = [
        (graph_id, node, parent)
        for graph_id, parents in graphs.items()
        for node, parent in parents.items()
    ]
    nodes_df = spark.createDataFrame(edges, "family int, node string, parent string")
    expected = [
        (graph_id, node, *find_root(graphs[graph_id], node))
        for graph_id, node, _ in edges
    ]
    assert_rows(resolve_root_ancestors(nodes_df, "family", "node", "parent"), expected)
