"""Main entry point: process every requested run of every report in one job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from reportloom.catalog import DEFAULT_SUBSIDIARY, Catalog
from reportloom.operators import paging
from reportloom.operators.columns import with_scope
from reportloom.operators.faults import VALIDATION_COLUMNS
from reportloom.operators.keys import PAGE_KEY
from reportloom.operators.landed import Landed
from reportloom.session import cached, scratch_table
from reportloom.sinks.report_tables import RUNS, page_content, refresh_tables
from reportloom.sinks.store import Store
from reportloom.sources.tables import check_schemas, read_publishing_catalog, read_table


def refresh_all_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reports: Sequence[str] | None = None,
    subsidiary: str | None = None,
) -> DataFrame:
    """Publish every report in the catalog and return each request's outcome, including those with no response.

    Writes one output per report, ``manifest`` and ``summary`` for paged reports, ``counts`` for
    directories, ``errors``, and ``runs``. Outputs are published atomically, so rerunning an interrupted job
    creates no duplicates. ``subsidiary`` filters the reports that accept one; None means all.
    Publishing replaces all earlier outputs in ``out_dir``, so use a separate directory for a filtered refresh.
    """
    check_schemas(
        spark,
        data_dir,
        "report_requests",
        "report_catalog",
        "responses",
        "report_fields",
    )
    catalog = read_publishing_catalog(spark, data_dir, reports)
    requests, responses = (
        _filter_to_scope(read_table(spark, data_dir, name), catalog, subsidiary)
        for name in ("report_requests", "responses")
    )
    validated = Landed(responses, catalog).counted().pages()
    with (
        scratch_table(
            validated.select(*PAGE_KEY, *VALIDATION_COLUMNS, *page_content(catalog)),
            "report",
        ) as pages,
        cached(
            paging.include_unanswered_requests(
                requests, paging.run_outcomes(pages, catalog)
            )
        ) as runs,
    ):
        store = Store(spark, out_dir).publish(refresh_tables(pages, runs, catalog))
    success = isnull("code")
    return store.read(RUNS.name).select(
        "run_id",
        "report",
        "scope",
        success.alias("success"),
        "code",
        when(~success, col("stop_page")).alias("failed_page"),
        "record_count",
    )


def _filter_to_scope(
    df: DataFrame, catalog: Catalog, subsidiary: str | None
) -> DataFrame:
    scoped = with_scope(df.where(col("report").isin(catalog.names)), catalog)
    if subsidiary is None:
        return scoped
    return scoped.where(col("scope").isin("", subsidiary or DEFAULT_SUBSIDIARY))
