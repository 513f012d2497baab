"""Streaming job entry points. Each watches ``NAME.parquet`` folders in ``data_dir`` and writes tables to ``out_dir``.

With a trigger interval in ``every``, such as "1 minute", a job runs until stopped. Otherwise it processes the
available files and exits.
"""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reportloom.sinks.store import Store
from reportloom.sources.scan import Scanner
from reportloom.sources.tables import read_standard_catalog
from reportloom.streaming import answers, landing, latest, monitoring
from reportloom.streaming.runner import (
    FILES_PER_BATCH,
    start_stream,
    read_stream,
    start,
)


def stream_land_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append incoming responses to a landing table exactly once, despite duplicate deliveries and restarts.

    Writes ``responses.parquet``, partitioned by report, with one row per ``response_id``. Retries and failed responses
    are retained. Batch jobs and other streams can use ``out_dir`` as their ``data_dir`` while this job runs.
    """
    responses_df = read_stream(spark, data_dir, "responses", files_per_batch)
    return start_stream(landing.landing_writer(responses_df, out_dir), out_dir, every)


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    scanner: Scanner | None = None,
) -> StreamingQuery:
    """Answer incoming report requests: fetch, validate and transform each run, then publish one reply for it.

    Maintains ``answers``; use ``streaming.answers.find_answer`` to look up a run ID. A failed or timed-out run gets
    status 500 and an error object without affecting other runs. On restart, only the unfinished batch is refetched.
    """
    requests_df = read_stream(spark, data_dir, "report_requests", files_per_batch)
    apply_batch = partial(
        answers.answer_requests, data_dir=data_dir, scanner=scanner or Scanner()
    )
    return start(requests_df, Store(spark, out_dir), apply_batch, every)


def stream_assemble_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Track paginated runs as complete, failed or waiting. Pages may arrive out of order.

    Maintains ``run_states``, with one row per run and the page it ended at, failed at or is waiting for.
    """
    responses_df = read_stream(spark, data_dir, "responses", files_per_batch)
    apply_batch = partial(
        monitoring.assemble_runs, catalog=read_standard_catalog(spark, data_dir)
    )
    return start(responses_df, Store(spark, out_dir), apply_batch, every)


def stream_partner_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain each tenant's latest partner directory. Failed or older runs never overwrite it.

    Read it with ``streaming.latest.read_directory``. Failed runs are recorded in ``errors``.
    """
    responses_df = read_stream(spark, data_dir, "responses", files_per_batch)
    return start(responses_df, Store(spark, out_dir), latest.partner_directory, every)


def stream_cash_inflow_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain the latest cash inflow amounts for each subsidiary and week.

    Read them with ``streaming.latest.read_cells``. Amounts superseded by a retry are retracted.
    """
    responses_df = read_stream(spark, data_dir, "responses", files_per_batch)
    return start(responses_df, Store(spark, out_dir), latest.cash_inflow_cells, every)


def stream_hourly_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Aggregate hourly calls, failures, volume and latency per report, including late-arriving data.

    Maintains ``hours``, with one row per report and UTC hour. Duplicate deliveries of an attempt are counted once.
    """
    responses_df = read_stream(spark, data_dir, "responses", files_per_batch)
    return start(responses_df, Store(spark, out_dir), monitoring.hourly_health, every)


def stream_unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Match requests with responses and record an alert for each run with no response within ten minutes.

    Maintains ``alerts``, each "unanswered" or "slow". A response fetched on time but ingested late clears its alert.
    """
    streams = (
        read_stream(spark, data_dir, table, files_per_batch)
        for table in ("report_requests", "responses")
    )
    events_df = monitoring.union_requests_and_responses(*streams)
    return start(
        events_df, Store(spark, out_dir), monitoring.unanswered_requests, every
    )
