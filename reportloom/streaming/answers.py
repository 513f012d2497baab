"""End-to-end processing of report requests: fetch and validate each run, then publish one reply for it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ifnull, lit

from reportloom.catalog import PARTNER_FIELDS, Catalog
from reportloom.folders import HadoopFolder
from reportloom.operators.landed import Landed
from reportloom.operators.ordering import last_per_group
from reportloom.session import (
    cached_on_disk,
    can_broadcast,
    new_scratch_path,
    scratch_table,
)
from reportloom.sinks.formats import Table
from reportloom.sinks.replies import build_replies_with_outcomes
from reportloom.sinks.store import Load, Store
from reportloom.sources.scan import Scanner, read_api_calls
from reportloom.sources.tables import read_catalog

ANSWERS = Table("answers", lookup_by="run_id")


def answer_requests(
    batch: DataFrame, store: Store, load: Load, data_dir: str, scanner: Scanner
) -> None:
    """Append a row to ``answers`` for each unanswered run. The catalog is reloaded from ``data_dir`` every batch."""
    spark = batch.sparkSession
    page_store = Store(spark, new_scratch_path(spark, "pages"))
    with (
        # Cache the batch to avoid separate full scans for its time ranges, run IDs and rows.
        cached_on_disk(batch),
        scratch_table(_get_pending_requests(batch, store)) as requests_df,
        HadoopFolder(spark, page_store.root).temporary(),
    ):
        responses_df = scanner.land(
            read_api_calls(spark, data_dir, requests_df), page_store, compact=False
        )
        catalog = read_catalog(spark, data_dir).with_fields(
            {"partners": PARTNER_FIELDS}
        )
        load.write({ANSWERS: build_answers(responses_df, requests_df, catalog)})


def build_answers(
    responses_df: DataFrame, requests_df: DataFrame, catalog: Catalog
) -> DataFrame:
    """Build each request's outcome and ``reply`` from the latest attempt for each page.

    A timed-out call gets the ``code`` "timeout" and is reported as a transport fault in the reply.
    """
    landed = Landed(
        responses_df.where(col("ending") != "silence"), catalog, is_counted=True
    )
    timeout_keys_df = responses_df.where(col("ending") == "timeout").select(
        "run_id", col("page_no").alias("stop_page")
    )
    # Broadcast the timeouts when small enough, to avoid shuffling the assembled replies.
    timeouts_df = timeout_keys_df.withColumn("ending", lit("timeout")).hint(
        "broadcast" if can_broadcast(timeout_keys_df) else "merge"
    )
    answers_df = build_replies_with_outcomes(landed, requests_df).join(
        timeouts_df, timeout_keys_df.columns, "left"
    )
    code = ifnull("ending", "code").alias("code")
    pages_read = col("stop_page").alias("pages_read")
    request_columns = "run_id", "tenant_id", "report", "requested_at"
    return answers_df.select(
        *request_columns,
        code,
        "status",
        pages_read,
        "record_count",
        col("body").alias("reply"),
    )


def read_answers(store: Store) -> DataFrame:
    """Read all published answers."""
    return store.read(ANSWERS.name).drop("tenant_id", "requested_at")


def find_answer(store: Store, run_id: int) -> DataFrame:
    """Look up a run's answer (empty if unanswered). Predicate pushdown skips data pages that cannot contain it."""
    return store.read(ANSWERS.name, col("run_id") == run_id)


def _get_pending_requests(batch: DataFrame, store: Store) -> DataFrame:
    answered_df = store.history(ANSWERS.name, batch, ["run_id"], "requested_at")
    return last_per_group(batch, ["run_id"], ["requested_at"]).join(
        answered_df.select("run_id"), "run_id", "left_anti"
    )
