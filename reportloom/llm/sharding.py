"""Split rows into contiguous shards of nearly equal byte size, using prefix sums over sorted partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from reportloom.functions.common import column, integer_divide
from reportloom.llm.mixing import MIX_POSITION
from reportloom.llm.rows import stored, doc_text_column
from reportloom.session import PARQUET_OPTIONS


def size_in_bytes(text_col: str) -> Column:
    """Return the UTF-8 byte length plus one separator byte, so empty and null texts have a non-zero size."""
    return octet_length(doc_text_column(text_col)).cast("long") + 1


def assign_shards(
    df: DataFrame, shards: int, size: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it, replacing any columns with those names.

    Rows are sorted by ``order_by``, nulls first, and split into equal ranges of cumulative ``size``. Each row goes to
    the shard containing its midpoint, so a shard deviates from the target size by at most the largest row. A row
    larger than the target may leave an adjacent shard empty. Sizes that are null or below 1 count as 1, and ties are
    ordered arbitrarily. The result is sorted by shard and slot. Its partition count depends on the data volume, not
    on ``shards``.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    packed = df.select(
        struct(*map(column, order_by)).alias("order"),
        # Use the input partition ID as a tiebreaker so that a long run of equal keys can be split.
        spark_partition_id().alias("origin"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        struct(*map(column, df.columns)).alias("row"),
    )
    partitioned = stored(
        packed.repartitionByRange("order", "origin").withColumn(
            "part", spark_partition_id()
        )
    )

    # One row per partition.
    totals = partitioned.groupBy("part").agg(F.sum("size").alias("bytes"))
    partition_offset = F.sum("bytes").over(Window.orderBy("part")) - col("bytes")
    offsets = stored(totals.select("part", "bytes", partition_offset.alias("offset")))
    total_size, num_partitions = (
        value or 1 for value in offsets.agg(F.sum("bytes"), F.max("part") + 1).first()
    )

    partition_window = (
        Window.partitionBy("part")
        .orderBy("order", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doubled_midpoint = 2 * (col("offset") + F.sum("size").over(partition_window)) - col(
        "size"
    )
    shard = integer_divide(
        doubled_midpoint.cast("decimal(20,0)") * shards, 2 * total_size
    ).cast("int")
    # Hash partitioning would lose the partition order and give some tasks several ranges and others none.
    repartitioned = partitioned.repartitionById(num_partitions, "part").join(
        broadcast(offsets), "part"
    )
    sharded = repartitioned.select(
        "row",
        "part",
        shard.alias("shard"),
        count("*").over(partition_window).alias("rank"),
    )

    # One row per partition, plus one per shard boundary.
    segments = sharded.groupBy("part", "shard").agg(
        count("*").alias("rows"), F.max("rank").alias("last_rank")
    )
    last_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - 1
    slot_offsets = stored(
        segments.select("part", "shard", (last_slot - col("last_rank")).alias("shift"))
    )
    output_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("rank") + col("shift"))
    )
    return (
        sharded.join(broadcast(slot_offsets), ["part", "shard"])
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int,
    order_by: Sequence[str] | None = None,
    text_col: str = "text",
) -> None:
    """Write ``documents`` and their slots as Parquet, partitioned by shard. ``path`` must not already exist.

    By default, documents are ordered by ``mix_position`` if that column exists, and by ``doc_id`` otherwise.
    """
    order_by = order_by or [
        MIX_POSITION if MIX_POSITION in documents.columns else "doc_id"
    ]
    sharded = assign_shards(documents, shards, size_in_bytes(text_col), order_by)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").options(
        **PARQUET_OPTIONS
    ).parquet(path)
