"""Aggregate validated pages into runs. Runs are atomic: a fault on any page read leaves the run with no records.

Only valid pages below the page cap can continue pagination, so the cap bounds the data collected per run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_min,
    col,
    collect_list,
    equal_null,
    explode,
    ifnull,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from reportloom.catalog import Catalog
from reportloom.functions.common import alias_columns, built_once
from reportloom.operators.keys import ATTEMPT_ORDER, RUN_KEY
from reportloom.operators.ordering import last_per_group

_LAST_PAGE_COLUMNS = (
    "detail",
    "error_json",
    "exceeds",
    "declined",
    "count",
    "totalRecords",
    "totalChunks",
)


def latest_attempts(attempts: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the latest attempt for each page, dropping superseded attempts and duplicate deliveries."""
    return last_per_group(
        attempts,
        ("run_id", "page_no") if catalog.has_paged else ("run_id",),
        ATTEMPT_ORDER,
    )


def run_outcomes(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one outcome row for each run that has at least one page.

    ``stop_page`` is the last page read and ``code`` is its fault, or null for a successful run. ``record_count``
    is 0 for a failed run. ``detail``, ``declined`` and the upstream totals come from the last page read.
    """
    if catalog.has_paged:
        return paged_run_outcomes(pages)
    return pages.select(
        *RUN_KEY,
        col("page_no").alias("stop_page"),
        col("fault").alias("code"),
        when(isnull("fault"), col("record_count")).otherwise(0).alias("record_count"),
        *_LAST_PAGE_COLUMNS,
    )


def paged_run_outcomes(pages: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute :func:`run_outcomes` for paginated runs, plus ``extra_aggs`` over each run's pages in the same shuffle.

    Reading stops at the lowest page number that is missing or does not continue pagination.
    """
    has_next = col("leads_on")
    nonterminal_pages = collect_list(when(has_next, struct("page_no", "record_count")))
    terminal_page = F.min(
        when(~has_next, struct("page_no", "fault", "record_count", *_LAST_PAGE_COLUMNS))
    )
    return (
        pages.groupBy(*RUN_KEY)
        .agg(
            nonterminal_pages.alias("leading"),
            terminal_page.alias("last"),
            *alias_columns(extra_aggs),
        )
        .withColumn("stop_page", _first_missing_page(col("leading.page_no")))
        .select(*RUN_KEY, "stop_page", *_outcome(), *extra_aggs)
    )


def trim_pages(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep each run's pages through its stop page, even if that page failed, and add ``run_is_good``."""
    run_window = Window.partitionBy("run_id")
    page_no = col("page_no")
    has_next = col("leads_on")
    if not catalog.has_paged:
        # Each run is a single row here. The window blocks predicate pushdown, which would repeat the parsing.
        return pages.withColumn("run_is_good", F.count("fault").over(run_window) == 0)
    return (
        pages.where(page_no <= catalog.page_cap)
        .withColumns(
            {
                "_leading": collect_list(when(has_next, page_no)).over(run_window),
                "_sound_end": F.min(when(isnull("fault") & ~has_next, page_no)).over(
                    run_window
                ),
            }
        )
        .withColumn("_stop", _first_missing_page(col("_leading")))
        .where("page_no <= _stop")
        .withColumn("run_is_good", equal_null("_sound_end", "_stop"))
        .drop("_leading", "_sound_end", "_stop")
    )


def good_pages(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the pages read by successful runs."""
    return trim_pages(pages, catalog).where("run_is_good").drop("run_is_good")


def good_stored_pages(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return :func:`good_pages` for cached or stored pages, which are cheap to scan twice.

    Only validation results are shuffled by run. Responses stay partitioned by page, so a long run spans many tasks.
    """
    if not catalog.has_paged:
        return pages.where(isnull("fault"))
    join_keys = ["run_id", "page_no"]
    return pages.join(
        good_pages(pages, catalog).select(join_keys), join_keys, "left_semi"
    )


def page_numbers(runs: DataFrame) -> DataFrame:
    """Expand run outcomes into the ``run_id`` and ``page_no`` of each page read."""
    return runs.select(
        "run_id", explode(sequence(lit(1), "stop_page")).alias("page_no")
    )


def chunk_manifest(valid_pages: DataFrame) -> DataFrame:
    """Return one row per chunk, with the unverified ``chunk`` and ``count`` reported by upstream."""
    return valid_pages.select("run_id", "page_no", "report", "chunk", "count")


def run_summary(runs: DataFrame) -> DataFrame:
    """Return the last page's totals and the number of chunks for each successful run."""
    return runs.where(isnull("code")).select(
        "run_id",
        "report",
        lit(True).alias("success"),
        "totalRecords",
        "totalChunks",
        col("stop_page").cast("bigint").alias("filesGenerated"),
    )


def count_records(runs: DataFrame) -> DataFrame:
    """Compare each successful run's actual record count with the count reported by upstream."""
    return runs.where(isnull("code")).select(
        "run_id",
        lit(True).alias("success"),
        col("record_count").alias("count"),
        col("count").alias("upstream_count"),
        equal_null("record_count", "count").alias("agrees"),
    )


def include_unanswered_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the outcome of every scoped request. Requests with no response fail with ``missing_page`` on page 1."""
    outcomes = requests.select(*RUN_KEY).join(runs.drop(*RUN_KEY[1:]), "run_id", "left")
    return outcomes.withColumns(
        {
            "is_answered": isnotnull("stop_page"),
            "code": when(isnull("stop_page"), "missing_page").otherwise(col("code")),
            "stop_page": ifnull("stop_page", lit(1)),
            "record_count": zeroifnull("record_count"),
        }
    )


def _first_missing_page(page_numbers: Column) -> Column:
    """Return the smallest positive integer missing from the array."""
    return array_min(
        array_except(sequence(lit(1), size(page_numbers) + 1), page_numbers)
    )


@built_once
def _outcome() -> list[Column]:
    """Build a run's outcome columns from ``leading`` and ``last``, ignoring ``last`` if an earlier page is missing."""
    last_page = col("last")
    stop_page = col("stop_page")
    is_contiguous = last_page.page_no == stop_page
    preceding_pages = F.filter("leading", lambda page: page.page_no < stop_page)
    record_count = aggregate(
        preceding_pages.record_count,
        last_page.record_count,
        lambda total, count: total + count,
    )
    return [
        when(is_contiguous, last_page.fault).otherwise("missing_page").alias("code"),
        when(is_contiguous & isnull(last_page.fault), record_count)
        .otherwise(0)
        .alias("record_count"),
        *(
            when(is_contiguous, last_page[name]).alias(name)
            for name in _LAST_PAGE_COLUMNS
        ),
    ]
