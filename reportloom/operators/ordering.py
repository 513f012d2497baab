"""Skew-resistant ordered operations within groups.

A window sends each group to a single task, which fails once a tenant holds a third of the table. These
operators range-partition the table evenly instead, so a large group spans many partitions. Each partition
is processed independently, then adjusted for the preceding ones using one summary row per partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from reportloom.catalog import CHUNK_SIZE
from reportloom.functions.common import integer_divide
from reportloom.session import checkpointed

Order = Sequence[str | Column]

_GROUP = "_group"
_SLICE = "_slice"
_PLACE = "_place"
_TOTAL = "_total"
_CARRY = "_carry"


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order``.

    Spark plans this as a window group limit on both sides of the shuffle. Each input task emits one row
    per group, so even a heavily skewed group shuffles little data.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        rows.withColumn(_PLACE, row_number().over(newest_first))
        .where(col(_PLACE) == 1)
        .drop(_PLACE)
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must be unique within a group."""
    partitioned = _range_partition(rows, keys, order)
    preceding_count = coalesce(
        F.sum(_TOTAL).over(_preceding_rows_window([_GROUP], _SLICE)), lit(0)
    )
    offsets = (
        partitioned.groupBy(_GROUP, _SLICE)
        .agg(count("*").alias(_TOTAL), F.min(_PLACE).alias(_PLACE))
        .select(_GROUP, _SLICE, (preceding_count - col(_PLACE) + 1).alias(_CARRY))
    )
    if not keys:
        offsets = broadcast(offsets)  # Only one row per partition
    numbered = partitioned.join(offsets, [_GROUP, _SLICE]).withColumn(
        name, col(_PLACE) + col(_CARRY)
    )
    return numbered.drop(_GROUP, _SLICE, _PLACE, _CARRY)


def running_sum(
    rows: DataFrame, keys: Sequence[str], order: Order, value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row. Nulls count as 0."""
    aggregated = _add_prefix_aggregates(rows, keys, order, value, F.sum, F.sum(value))
    total = zeroifnull(_CARRY) + zeroifnull(_TOTAL) + zeroifnull(value)
    return aggregated.withColumn(name, total).drop(_TOTAL, _CARRY)


def previous_value(
    rows: DataFrame, keys: Sequence[str], order: Order, value: str, name: str
) -> DataFrame:
    """Add the group's last non-null ``value`` before each row, for use as a lag or in an as-of join."""
    partition_last = max_by(value, when(col(value).isNotNull(), col(_PLACE)))
    aggregated = _add_prefix_aggregates(
        rows, keys, order, value, lambda column: last(column, True), partition_last
    )
    return aggregated.withColumn(name, coalesce(_TOTAL, _CARRY)).drop(_TOTAL, _CARRY)


def trailing_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregate: Column,
    window_size: int,
    name: str,
) -> DataFrame:
    """Add a rolling ``aggregate`` over up to ``window_size`` preceding rows within each group.

    Groups are split into small buckets, and each bucket's last rows are copied into the next as overlap.
    """
    bucket_size = 100 * window_size
    row_no = col("_row")
    bucket = integer_divide(row_no, bucket_size)
    overlap_bucket = integer_divide(row_no + window_size, bucket_size)
    trailing_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("_row")
        .rowsBetween(-window_size, -1)
    )
    return (
        number_rows(rows, keys, order, "_row")
        .withColumn("_stretch", explode(sequence(bucket, overlap_bucket)))
        .withColumn(name, aggregate.over(trailing_window))
        .where(col("_stretch") == bucket)
        .drop("_row", "_stretch")
    )


def assign_chunks(
    rows: DataFrame,
    order: Order,
    chunk_size: int = CHUNK_SIZE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Split an ordered table, or each of its groups, into chunks of ``chunk_size`` rows.

    Adds ``row_no`` and ``chunk``, both 1-based, and ``pos``, the 0-based position within the chunk.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be at least 1, not {chunk_size}")
    row_index = col("row_no") - 1
    return number_rows(rows, keys, order, "row_no").withColumns(
        {
            "chunk": (integer_divide(row_index, chunk_size) + 1).cast("int"),
            "pos": (row_index % chunk_size).cast("int"),
        }
    )


def _range_partition(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition and sort rows. Partition bounds are sampled, so the result is checkpointed before reuse."""
    group_key = (
        struct(*keys) if keys else lit(0)
    )  # A struct makes the join key null-safe
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return checkpointed(
        ordered.withColumns(
            {
                _GROUP: group_key,
                _SLICE: spark_partition_id(),
                _PLACE: monotonically_increasing_id(),
            }
        )
    )


def _preceding_rows_window(partition_by: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_prefix_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: str,
    agg_fn: Callable[[str], Column],
    partition_agg: Column,
) -> DataFrame:
    """Add ``agg_fn`` over the group's preceding rows in the same partition (_total) and earlier partitions (_carry)."""
    partitioned = _range_partition(rows, keys, order)
    # Only a partition's first group can start in an earlier partition, so there is at most one row per partition.
    carry_values = (
        partitioned.groupBy(_GROUP, _SLICE)
        .agg(partition_agg.alias(_TOTAL))
        .select(
            _GROUP,
            _SLICE,
            agg_fn(_TOTAL).over(_preceding_rows_window([_GROUP], _SLICE)).alias(_CARRY),
        )
        .where(isnotnull(_CARRY))
    )
    # Repartition by id, because hash partitioning could send several of a group's partitions to the same task.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitioned.repartitionById(num_partitions, _SLICE)
        .withColumn(
            _TOTAL, agg_fn(value).over(_preceding_rows_window([_GROUP, _SLICE], _PLACE))
        )
        .join(broadcast(carry_values), [_GROUP, _SLICE], "left")
        .drop(_GROUP, _SLICE, _PLACE)
    )
