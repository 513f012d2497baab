"""Build the output tables for each report, based on its handling type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from reportloom.catalog import Catalog, Handling, Report
from reportloom.operators import paging
from reportloom.operators.envelope import payload_text
from reportloom.operators.faults import collect_errors
from reportloom.operators.matrix import matrix_json, weekly_amounts
from reportloom.operators.records import packed_records, unpack_records
from reportloom.sinks.formats import Table

RUNS = Table("runs")
ERRORS = Table("errors")
MANIFEST = Table("manifest")
SUMMARY = Table("summary")
COUNTS = Table("counts", "json")

_RUN_ID_COLUMNS = ("run_id", "tenant_id")


def page_content(catalog: Catalog) -> list[Column]:
    """Return the columns that report outputs need from a decoded page, so that the raw response can be dropped.

    These are its typed ``records``, its ``periods`` or its ``payload`` text. A page whose only fault is
    exceeding the page cap retains its content.
    """
    row_reports = catalog.where(is_delivered_as_rows)
    matrix_reports = catalog.handled_as(Handling.MATRIX)
    text_reports = catalog.where(
        lambda report: report not in row_reports and report not in matrix_reports
    )
    builders = {
        "records": (row_reports, packed_records),
        "periods": (matrix_reports, lambda _: col("periods")),
        "payload": (text_reports, lambda reports: reports.per_handling(payload_text)),
    }
    has_valid_content = isnull("fault") | (col("fault") == "page_cap")
    return [
        when(
            has_valid_content & col("report").isin(reports.names), build(reports)
        ).alias(name)
        for name, (reports, build) in builders.items()
        if reports.names
    ]


def refresh_tables(
    pages: DataFrame, runs: DataFrame, catalog: Catalog
) -> dict[Table, DataFrame]:
    """Return ``runs``, its side tables and all report tables, from stored pages with validation results and content."""
    outputs = {RUNS: runs, **side_tables(pages, runs, catalog)}
    valid_pages = pages.where(isnull("fault"))
    successful_runs = runs.where(isnull("code"))
    for report in catalog:
        report_filter = col("report") == report.name
        report_pages = valid_pages.where(report_filter)
        if report.is_paged:
            report_pages = report_pages.join(
                paging.page_numbers(successful_runs.where(report_filter)),
                ["run_id", "page_no"],
                "left_semi",
            )
        outputs |= report_table(report_pages, report)
    return outputs


def side_tables(
    pages: DataFrame, runs: DataFrame, catalog: Catalog
) -> dict[Table, DataFrame]:
    """Return ``errors``, plus ``manifest`` and ``summary`` for paged reports and ``counts`` for directory reports."""
    outputs = {ERRORS: collect_errors(runs)}
    if paged_reports := catalog.handled_as(Handling.PAGED).names:
        is_paged = col("report").isin(paged_reports)
        outputs[MANIFEST] = paging.chunk_manifest(
            paging.good_pages(pages.where(is_paged), catalog)
        )
        outputs[SUMMARY] = paging.run_summary(runs.where(is_paged))
    if directory_reports := catalog.handled_as(Handling.DIRECTORY).names:
        outputs[COUNTS] = paging.count_records(
            runs.where(col("report").isin(directory_reports))
        )
    return outputs


def is_delivered_as_rows(report: Report) -> bool:
    """Return whether a report's output is typed records, rather than one JSON value per page."""
    return bool(report.fields) and report.handling not in (
        Handling.MATRIX,
        Handling.SINGLE_ROW,
        Handling.UNCHANGED,
    )


def report_table(valid_pages: DataFrame, report: Report) -> dict[Table, DataFrame]:
    """Build the output table named after ``report`` from the :func:`page_content` of its successful runs.

    Paged records are written as Parquet and other typed records as JSON lines. A matrix or an untyped
    payload is written as a nested value, one JSON line per page.
    """
    report_catalog = Catalog((report,))
    if report.handling is Handling.MATRIX:
        matrices = matrix_json(weekly_amounts(valid_pages)).select(
            *_RUN_ID_COLUMNS, "scope", "matrix"
        )
        return {Table(report.name, "json", nested="matrix"): matrices}
    if is_delivered_as_rows(report):
        if report.is_paged:
            return {
                Table(report.name): unpack_records(
                    valid_pages, report_catalog, (*_RUN_ID_COLUMNS, "page_no")
                )
            }
        passthrough_cols = (
            (*_RUN_ID_COLUMNS, "record_count")
            if report.handling is Handling.DIRECTORY
            else _RUN_ID_COLUMNS
        )
        return {
            Table(report.name, "json"): unpack_records(
                valid_pages, report_catalog, passthrough_cols
            )
        }
    payloads = valid_pages.select(*_RUN_ID_COLUMNS, "scope", "page_no", "payload")
    return {Table(report.name, "json", nested="payload"): payloads}
