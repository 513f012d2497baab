"""Helpers for reading input tables as streams and applying each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reportloom.session import configure
from reportloom.sinks.store import Load, Store
from reportloom.sources.tables import SCHEMAS, table_path

FILES_PER_BATCH = 1000

# Batch handler: takes the micro-batch, the store as of the previous batch, and the load to write changes to.
ApplyBatch = Callable[[DataFrame, Store, Load], None]


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table's Parquet folder as a stream, using its declared schema."""
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(
        table_path(data_dir, table_name)
    )


def start(
    stream_df: DataFrame,
    store: Store,
    apply_batch: ApplyBatch,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``apply_batch`` at a trigger interval such as "1 minute", or by default until available input is processed.

    The checkpoint is kept in the store, so restarting with the same store resumes the stream. Spark may then replay
    the last batch: it is skipped if its load was committed, and an uncommitted load leaves no visible data.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        load_name = f"batch-{batch_id}"
        if not store.has_load(load_name):
            with store.load(load_name) as load:
                apply_batch(batch_df, store, load)
        store.compact()

    return start_stream(
        stream_df.writeStream.foreachBatch(apply_once), store.root, trigger_interval
    )


def start_stream(
    writer: DataStreamWriter, out_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint in ``out_dir``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
