"""Exactly-once ingestion of the response stream, using Spark's built-in state store and file sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from pyspark.sql.streaming import DataStreamWriter

from reportloom.session import PARQUET_OPTIONS
from reportloom.sources.tables import read_table, table_path


def landing_writer(responses_df: DataFrame, out_dir: str) -> DataStreamWriter:
    """Build a writer that deduplicates by ``response_id``, with no watermark, and appends to ``responses.parquet``.

    The state holds only one ID per attempt. Spark reads only the files committed to the sink's metadata log,
    so replaying a batch after a restart creates no duplicates.
    """
    writer = (
        responses_df.dropDuplicates(["response_id"])
        .writeStream.format("parquet")
        .partitionBy("report")
    )
    return writer.options(path=table_path(out_dir, "responses"), **PARQUET_OPTIONS)


def read_inventory(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per landed attempt, with the body size in bytes instead of the body."""
    body_bytes = octet_length("body").cast("bigint").alias("body_bytes")
    responses_df = read_table(spark, out_dir, "responses")
    return responses_df.select(
        "response_id", "run_id", "report", "page_no", "fetched_at", body_bytes
    )
