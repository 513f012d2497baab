"""Pagination checks: unused fetches, pages to refetch, inconsistent extracts and page cap headroom."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from reportloom.catalog import Catalog
from reportloom.functions.common import alias_columns
from reportloom.operators.envelope import DOCUMENT
from reportloom.operators.keys import ATTEMPT_ORDER, REQUEST_COLUMNS
from reportloom.operators.landed import Landed
from reportloom.operators.paging import paged_run_outcomes, latest_attempts
from reportloom.operators.records import RecordLayout


def classify_page_attempts(landed: Landed) -> DataFrame:
    """Classify each attempt as superseded, read, surplus (after a successful run's end) or stranded (after a fault)."""
    attempts = landed.responses.select("run_id", "page_no", *ATTEMPT_ORDER)
    latest_response_ids = latest_attempts(attempts, landed.catalog).select(
        "response_id", lit(True).alias("counts")
    )
    disposition = (
        when(isnull("counts"), "superseded")
        .when(col("page_no") <= col("stop_page"), "read")
        .when(isnull("code"), "surplus")
        .otherwise("stranded")
    )
    return (
        attempts.dropDuplicates(["response_id"])
        .join(latest_response_ids, "response_id", "left")
        .join(landed.runs().select("run_id", "stop_page", "code"), "run_id")
        .select(
            "response_id",
            "run_id",
            "page_no",
            disposition.alias("disposition"),
            "stop_page",
        )
    )


def find_pages_to_refetch(landed: Landed) -> DataFrame:
    """Return one request per missing or invalid page of each retryable failed run.

    A run ends at its first valid page with no next page. If no such page has landed, the last page is
    estimated from the landed pages, and its request has ``follow`` set to continue paginating from there.
    """
    last_page = ifnull("known_end", least("likely_end", landed.catalog.page_cap)).cast(
        "int"
    )
    page = try_element_at("landed", col("page_no"))
    return (
        _group_landed_pages_by_run(landed)
        .where(col("code") != "page_cap")
        .withColumn("last_page", last_page)
        .withColumn("page_no", explode(sequence(lit(1), "last_page")))
        .where(~page.is_sound.eqNullSafe(True))
        .select(
            *REQUEST_COLUMNS,
            "page_no",
            (isnull("known_end") & (col("page_no") == col("last_page"))).alias(
                "follow"
            ),
            ifnull(page.fault, lit("missing_page")).alias("reason"),
            zeroifnull(page.attempts).alias("attempts"),
            "last_page",
        )
    )


def audit_paging(landed: Landed) -> DataFrame:
    """Count pages reporting a wrong count, page number or total, and ids duplicated across pages, per successful run."""
    page_metrics = {
        "record_count": F.max("run_records"),
        "wrong_counts": count_if(~equal_null("count", "record_count")),
        "wrong_echoes": count_if(~equal_null("chunk", "page_no")),
        "wrong_totals": count_if(~equal_null("totalRecords", "run_records")),
    }
    # Every page gets exactly one empty id as a sentinel, so that group holds the metrics for all the run's pages.
    is_empty_id = col("id") == ""
    return (
        landed.good_pages(
            ids=array_union(lit([""]), _extract_record_ids(landed.catalog))
        )
        .withColumn(
            "run_records", F.sum("record_count").over(Window.partitionBy("run_id"))
        )
        .withColumn("id", explode("ids"))
        .groupBy("run_id", "report", "id")
        .agg(count("*").alias("pages"), *alias_columns(page_metrics))
        .groupBy("run_id", "report")
        .agg(
            *(F.max(when(is_empty_id, col(name))).alias(name) for name in page_metrics),
            count_if(~is_empty_id & (col("pages") > 1)).alias("overlapping_ids"),
        )
        .withColumn(
            "consistent",
            greatest("wrong_counts", "wrong_echoes", "wrong_totals", "overlapping_ids")
            == 0,
        )
    )


def compute_page_cap_headroom(
    runs: DataFrame, catalog: Catalog, threshold_percent: int = 90
) -> DataFrame:
    """Compute how close the latest successful or capped run came to the page cap, per tenant and report."""
    is_successful = isnull("code")
    latest_run = col("last")
    page_cap = catalog.page_cap
    is_near_cap = latest_run.stop_page * 100 >= page_cap * threshold_percent
    return (
        runs.where(is_successful | (col("code") == "page_cap"))
        .groupBy("tenant_id", "report")
        .agg(
            count_if(is_successful).alias("good_runs"),
            count("code").alias("capped_runs"),
            F.max(when(is_successful, col("stop_page"))).alias("max_pages"),
            F.max(struct("requested_at", "run_id", "stop_page", "code")).alias("last"),
        )
        .withColumn("pages_left", page_cap - latest_run.stop_page)
        .withColumn(
            "verdict",
            when(isnotnull(latest_run.code), "over")
            .when(is_near_cap, "near")
            .otherwise("ok"),
        )
        .drop("last")
    )


def _group_landed_pages_by_run(landed: Landed) -> DataFrame:
    """Return each run's outcome, its known or estimated last page, and a map of its ``landed`` pages up to the cap."""
    page_no = col("page_no")
    is_valid = col("is_sound")
    within_cap = page_no <= landed.catalog.page_cap
    total_pages = DOCUMENT["totalChunks"].number
    pages = landed.pages(
        is_sound=within_cap & (isnull("fault") | (col("fault") == "page_cap")),
        announced=when(total_pages % 1 == 0, total_pages),
    )
    attempt_counts = landed.responses.groupBy("run_id", "page_no").agg(
        count_distinct("response_id").alias("attempts")
    )
    page_entry = struct(page_no, struct(is_valid, "fault", "attempts"))
    return paged_run_outcomes(
        pages.join(attempt_counts, ["run_id", "page_no"]),
        subsidiary=F.max("subsidiary"),
        known_end=F.min(when(is_valid & ~col("has_next"), page_no)),
        likely_end=F.max(
            when(is_valid, greatest(page_no + 1, "announced")).otherwise(page_no)
        ),
        landed=map_from_entries(collect_list(when(within_cap, page_entry))),
    )


def _extract_record_ids(catalog: Catalog) -> Column:
    """Return a page's typed record ids as strings, using "" for a missing id."""
    layout = RecordLayout(catalog.with_only_fields())

    def get_record_id(record: Column) -> Column:
        return coalesce(
            *(slot.typed(record).cast("string") for slot in layout.slots), lit("")
        )

    return ifnull(transform(layout.records, get_record_id), array())
