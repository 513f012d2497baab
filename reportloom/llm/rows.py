"""Helpers for keying, materialising, sampling and filtering corpus rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from reportloom.functions.common import column
from reportloom.session import can_broadcast, scratch_table, staged

# Materialises a DataFrame as a table and returns that table.
Materializer = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_current_materializer: ContextVar[Materializer] = ContextVar("store", default=staged)


def doc_id_column(id_col: str) -> Column:
    return column(id_col).cast("long").alias("doc_id")


def doc_text_column(text_col: str) -> Column:
    return coalesce(column(text_col), lit("")).alias("text")


def doc_key_column(id_col: str, text_col: str) -> Column:
    """Build a join key that links results back to their documents, even when IDs are null or duplicated."""
    return struct(
        doc_id_column(id_col), xxhash64(doc_text_column(text_col)).alias("text_hash")
    ).alias("key")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in shared storage. The table is kept unless created in a :func:`run_staged_steps` step."""
    with freeing_shuffles(rows.sparkSession):
        return _current_materializer.get()(rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with freeing_shuffles(spark), ExitStack() as tables:
        yield lambda rows: tables.enter_context(scratch_table(rows))


def run_staged_steps(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run the steps in sequence, materialising each result. Only the final result is kept in shared storage.

    Once a step's result is written, its staged input and any intermediate tables it created are deleted.
    """
    spark = rows.sparkSession
    with ExitStack() as input_stack:
        for step_number, step in enumerate(steps, 1):
            with ExitStack() as output_stack:
                write_output = (
                    staged
                    if step_number == len(steps)
                    else lambda result: output_stack.enter_context(
                        scratch_table(result)
                    )
                )
                with scratch_space(spark) as materializer, _use_materializer(
                    materializer
                ):
                    rows = write_output(step(rows))
                input_stack.close()
                input_stack.enter_context(output_stack.pop_all())
    return rows


@contextmanager
def _use_materializer(hold: Materializer) -> Iterator[None]:
    token = _current_materializer.set(hold)
    try:
        yield
    finally:
        _current_materializer.reset(token)


def materialize_with_row_ids(rows: DataFrame, hold: Materializer = stored) -> DataFrame:
    """Add a unique ``row`` ID and materialise the result, so the IDs stay stable across task retries."""
    return hold(rows.withColumn("row", monotonically_increasing_id()))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects materialised rows with only a few numeric fields."""
    return broadcast(rows) if can_broadcast(rows) else rows


def count_blocks(total_size: Column, block_size: int) -> Column:
    """Return the number of blocks needed to hold ``total_size``."""
    return ceil(total_size / block_size).cast("int")


def block_indices(count_col: str) -> Column:
    """Return an array of indices from 0 up to, but excluding, the value of ``count_col``, which must be positive."""
    return sequence(lit(0), col(count_col) - 1)


def with_keys(documents: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a ``document`` struct alongside its ``key`` to avoid column name collisions in joins."""
    return documents.select(
        key, struct(*map(column, documents.columns)).alias("document")
    )


def filter_kept_documents(
    documents: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one document for each ``key`` flagged as ``kept``. ``decisions`` must have one row per input row."""
    per_key = decisions.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    dropped_or_duplicate = stored(per_key.where(~col("kept") | (col("rows") > 1)))
    dropped_keys, duplicate_keys = (
        dropped_or_duplicate.where(col("kept") == is_kept).select("key")
        for is_kept in (False, True)
    )
    filtered = with_keys(documents, doc_key_column(id_col, text_col)).join(
        broadcast_if_small(dropped_keys), "key", "left_anti"
    )
    return deduplicate_repeated_keys(filtered, duplicate_keys).select("document.*")


def deduplicate_repeated_keys(
    keyed_df: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Keep one row for each key in the materialised ``duplicate_keys``. Other rows bypass the aggregation."""
    if duplicate_keys.isEmpty():
        return keyed_df
    duplicate_keys = broadcast_if_small(duplicate_keys)
    deduplicated = keyed_df.join(duplicate_keys, "key", "left_semi").dropDuplicates(
        ["key"]
    )
    return keyed_df.join(duplicate_keys, "key", "left_anti").union(deduplicated)


def sample_labels(
    labels: DataFrame, documents: DataFrame, max_rows: int, id_col: str
) -> DataFrame:
    """Sample up to ``max_rows`` labels with a matching document, by ID hash. Expects one label per ``doc_id``."""
    matched = labels.join(
        documents.select(doc_id_column(id_col)), "doc_id", "left_semi"
    )
    return matched.orderBy(xxhash64("doc_id")).limit(max_rows)


def with_texts(
    sample: DataFrame, documents: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Join ``text`` onto a :func:`sample_labels` result, taking the lexicographic maximum for duplicate IDs."""
    labelled = documents.select(doc_id_column(id_col), doc_text_column(text_col)).join(
        broadcast(sample), "doc_id"
    )
    return labelled.groupBy(*sample.columns).agg(F.max("text").alias("text"))
