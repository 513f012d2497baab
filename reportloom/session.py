"""Spark session configuration and helpers for checkpointing, staging and caching intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from reportloom.folders import HadoopFolder

MAX_BROADCAST_BYTES = 48 << 20
PARQUET_OPTIONS = {
    # Stores responses in about half the space of Spark's default codec.
    "compression": "zstd",
    # After small responses, Parquet would buffer up to 10,000 rows of any size before its next page size check.
    "parquet.page.size.row.check.max": "500",
}

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
# Settings that only take effect at session startup.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression node takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across refresh outputs and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark copies and serializes JSON recursively, so the deepest responses it can parse overflow the default stack.
    "spark.driver.defaultJavaOptions": "-Xss8m",
    "spark.executorEnv.JDK_JAVA_OPTIONS": "-Xss8m",
}
# Defaults, applied only if not already set on the session.
_TUNING_CONF = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached tables, so that they produce fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A full response page is over half a megabyte, so the default 4,096-row batch would not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Each Arrow batch of responses sent to Python is copied several times off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Compressed JSON is far more expensive to process per byte than Spark's defaults assume.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The landing stream retains every id in state, so store it off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a configured session. Under ``spark-submit``, omit ``master`` so that the launcher sets it."""
    builder = SparkSession.builder.appName("reportloom").config(
        map=_STARTUP_CONF | settings
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the library's tuning defaults to a session without overriding existing settings."""
    # Exports and feeds have one folder per tenant; by default Spark would launch a listing task for each.
    listing_tasks = str(2 * spark.sparkContext.defaultParallelism)
    for key, value in {
        **_TUNING_CONF,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reportloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/reportloom/{purpose}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpointed`, but as Parquet, so that Spark has accurate size statistics."""
    return _materialize_as_parquet(rows, new_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def scratch_table(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a large intermediate result as a partitioned table in the shared folder, and delete it on exit."""
    folder = new_scratch_path(rows.sparkSession, "scratch")
    with HadoopFolder(rows.sparkSession, folder).temporary():
        yield _materialize_as_parquet(rows, f"{folder}/rows", *partition_by)


def can_broadcast(keys: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the materialized, fixed-width ``keys`` fit the size limit."""
    is_enabled = not keys.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    # Each hash table entry holds the row, its key (which may be just as wide) and pointers to both.
    return (
        is_enabled
        and keys.count() * 2 * (_estimate_value_bytes(keys.schema) + 8)
        <= MAX_BROADCAST_BYTES
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes. Lineage is preserved, so lost blocks are recomputed.

    The cache is populated eagerly; otherwise concurrent writes would each compute it.
    """
    try:
        rows.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on executor-local disk for sequential steps. Unlike :func:`cached`, this is lazy.

    A DataFrame that the caller has already cached is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def _estimate_value_bytes(value: DataType) -> int:
    """Estimate how many bytes a value of this fixed-width type occupies in a Spark row."""
    if isinstance(value, StructType):
        return 16 + sum(_estimate_value_bytes(field.dataType) for field in value)
    if not isinstance(value, NumericType | BooleanType):
        raise TypeError(
            f"counting rows does not bound the size of a {value.simpleString()} column"
        )
    return 8


def _materialize_as_parquet(
    rows: DataFrame, folder: str, *partition_by: str
) -> DataFrame:
    rows.write.partitionBy(*partition_by).options(**PARQUET_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
