"""Diagnostics for paged runs: chunk manifests, totals, pagination errors and unnecessary fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reportloom.analytics import paging_checks
from reportloom.catalog import PAGED_REPORTS
from reportloom.operators import paging
from reportloom.sinks.store import publish_table
from reportloom.sources.tables import read_landed_with_fields, read_landed_responses


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks of each successful paged run, with the numbering and counts reported by upstream.

    One row per page read, including empty pages. Values that are not whole JSON numbers become null.
    """
    return paging.chunk_manifest(
        read_landed_responses(spark, data_dir, *PAGED_REPORTS).good_pages()
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final upstream totals and the chunk count for each successful paged run.

    One row per run. Totals come from the last page, even if they conflict with earlier pages or the data.
    """
    return paging.run_summary(
        read_landed_responses(spark, data_dir, *PAGED_REPORTS).runs()
    )


def trim_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed attempt by whether its run uses it, to help measure and reduce retries and over-fetching.

    One row per ``response_id``: read, superseded by a retry, surplus (past the last page) or stranded (past an error).
    """
    return paging_checks.classify_page_attempts(
        read_landed_responses(spark, data_dir, *PAGED_REPORTS)
    )


def enforce_page_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pages each paged run read and whether it failed on the page cap."""
    runs = read_landed_responses(spark, data_dir, *PAGED_REPORTS).runs()
    is_capped = col("code").eqNullSafe("page_cap")
    return runs.select(
        "run_id",
        "report",
        col("stop_page").alias("pages_read"),
        is_capped.alias("capped"),
    )


def page_cap_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tenants' extracts have hit the page cap or are within 10% of it.

    One row per tenant and report. The status ("over", "near" or "ok") reflects its latest successful or capped run.
    """
    landed = read_landed_responses(spark, data_dir, *PAGED_REPORTS)
    return paging_checks.compute_page_cap_headroom(landed.runs(), landed.catalog)


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit successful extracts for inconsistent paging metadata and duplicates caused by unstable upstream ordering.

    One row per successful run, counting mismatched counts, page numbers and totals, and ids found on multiple pages.
    """
    return paging_checks.audit_paging(
        read_landed_with_fields(spark, data_dir, *PAGED_REPORTS)
    )


def refetch_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the pages to refetch so that failed runs can resume, and publish them as ``requests`` for the paged scan.

    One row per missing or failed page. Runs that failed on the page cap are excluded, as refetching cannot fix them.
    """
    plan = paging_checks.find_pages_to_refetch(
        read_landed_responses(spark, data_dir, *PAGED_REPORTS)
    )
    return publish_table(plan, "requests", out_dir).select(
        "run_id", "page_no", "reason", "attempts", "last_page"
    )
