"""Assemble each paged run into a bundle: the single nested JSON document that spreadsheet clients consume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    element_at,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from reportloom.functions.common import integer_divide
from reportloom.functions.json_text import build_json_array, member, build_json_object
from reportloom.operators.envelope import DOCUMENT, UnwrapRule
from reportloom.operators.faults import error_object
from reportloom.operators.landed import Landed
from reportloom.operators.paging import paged_run_outcomes
from reportloom.sinks.formats import Table
from reportloom.sinks.store import Store

BUNDLES = Table("bundles", "json", partition_by=("shelf",), nested="bundle")
RUN_IDS_PER_PARTITION = 100_000


def build_bundles(landed: Landed) -> DataFrame:
    """Return one row per run with ``success`` and ``bundle``: its totals and page blocks, or only ``error`` on failure.

    A bundle is a single value, so all its blocks are collected into one row. The page cap limits their number.
    """
    return bundled_runs(landed).select(
        "run_id", "report", isnull("code").alias("success"), "bundle"
    )


def bundled_runs(landed: Landed) -> DataFrame:
    """Return the outcome and ``bundle`` of every paged run that has a response."""
    block = struct(
        "page_no",
        build_json_object(
            *_raw_member_columns("chunk", "count"),
            member("data", UnwrapRule.DATA_ONLY.text),
        ).alias("text"),
        array(*_raw_member_columns("totalRecords", "totalChunks")).alias("totals"),
    )
    is_usable = isnull("fault") & (col("page_no") <= landed.catalog.page_cap)
    pages = landed.counted().pages(block=when(is_usable, block))
    stop_page = col("stop_page")
    success = isnull("code")
    bundle = build_json_object(
        member("success", lit("true")),
        element_at("blocks", stop_page).totals,
        member("filesGenerated", stop_page.cast("string")),
        member("files", build_json_array(F.slice("blocks.text", 1, stop_page))),
    )
    error_body = error_object(landed.catalog)
    runs = paged_run_outcomes(pages, blocks=sort_array(collect_list("block")))
    return runs.withColumn("bundle", when(success, bundle).otherwise(error_body)).drop(
        "blocks"
    )


def publish_bundles(bundles: DataFrame, store: Store) -> None:
    """Publish bundles partitioned by run id range. Rebalancing prevents each task from writing to every partition."""
    with_partition_key = bundles.withColumn(
        "shelf", integer_divide(col("run_id"), RUN_IDS_PER_PARTITION)
    )
    store.publish({BUNDLES: with_partition_key.hint("rebalance", "shelf")})


def find_bundle(store: Store, run_id: int) -> DataFrame:
    """Return the stored bundle for a run, scanning only its ``shelf`` partition."""
    partition_filter = col("shelf") == integer_divide(
        lit(run_id), RUN_IDS_PER_PARTITION
    )
    return store.read(BUNDLES.name).where(partition_filter & (col("run_id") == run_id))


def _raw_member_columns(*keys: str) -> list[Column]:
    """Return the given members of the page's document as JSON text, or SQL null for any that upstream omitted."""
    return [member(key, DOCUMENT[key].text) for key in keys]
