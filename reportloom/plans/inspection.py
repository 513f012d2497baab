"""Expose each intermediate step from response to record as a table, for debugging report output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from reportloom.catalog import PAGED_REPORTS, STANDARD_CATALOG, Handling
from reportloom.functions.json_values import Json
from reportloom.operators import envelope, faults, paging, records
from reportloom.operators.envelope import UnwrapRule, if_unwrappable
from reportloom.operators.landed import Landed
from reportloom.session import checkpointed
from reportloom.sinks.formats import Table
from reportloom.sinks.report_tables import ERRORS
from reportloom.sinks.store import Store
from reportloom.sources.tables import (
    read_landed_with_fields,
    read_landed_responses,
    read_table,
)

GOOD_RESPONSES = Table("good_responses")


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each attempt's body is strict JSON, and the JSON type that each unwrap rule yields.

    One row per ``response_id``, regardless of status and including attempts superseded by a retry.
    """
    return (
        envelope.decode_responses(read_table(spark, data_dir, "responses"))
        .select(
            "response_id",
            "valid",
            when(col("valid"), col("doc_kind")).alias("doc_kind"),
            if_unwrappable(UnwrapRule.DATA_ONLY.kind).alias("data_kind"),
            if_unwrappable(UnwrapRule.DATA_OR_SELF.kind).alias("or_self_kind"),
            if_unwrappable(UnwrapRule.TRUTHY_DATA_OR_SELF.kind).alias("truthy_kind"),
        )
        .distinct()
    )


def collect_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each failed run's first error to ``errors`` and the pages of successful runs to ``good_responses``.

    Returns the errors: the failed page, its ``code``, the upstream error text as ``detail``, and a readable message.
    Only run outcomes are checkpointed between the two writes; successful responses are copied without decoding.
    """
    landed = read_landed_responses(spark, data_dir)
    runs = checkpointed(landed.runs())
    good_responses = landed.pages_of(runs.where(isnull("code"))).select(
        landed.responses.columns
    )
    store = Store(spark, out_dir).publish(
        {ERRORS: faults.collect_errors(runs), GOOD_RESPONSES: good_responses}
    )
    return store.read(ERRORS.name).drop("tenant_id")


def check_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failure envelopes that would reach a spreadsheet as data because their report does not check ``success``.

    One row per successful run whose envelope has ``success`` false, with the upstream error and output record count.
    """
    unchecked_handlings = set(Handling) - {Handling.PAGED, Handling.DIRECTORY}
    declined_pages = (
        _read_by_handling(spark, data_dir, *unchecked_handlings)
        .good_pages()
        .where("declined")
    )
    return declined_pages.select(
        "run_id", "tenant_id", "report", "upstream_error", "record_count"
    )


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and upstream-reported record counts for each successful partner run."""
    return paging.count_records(
        read_landed_responses(spark, data_dir, "partners").runs()
    )


def unwrap_or_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads of reports whose envelope is optional."""
    return _extract_payloads(
        _read_by_handling(spark, data_dir, Handling.DATA_OR_SELF),
        envelope.unwrap_or_self,
    )


def unwrap_truthy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads from which matrix reports extract their periods."""
    return _extract_payloads(
        _read_by_handling(spark, data_dir, Handling.MATRIX), envelope.unwrap_truthy
    )


def unwrap_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads of reports that output only the ``data`` field."""
    return _extract_payloads(
        _read_by_handling(spark, data_dir, Handling.DATA_ONLY), envelope.unwrap_data
    )


def wrap_single_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads of single-row reports as one-element arrays, for all subsidiaries."""
    return _extract_payloads(
        _read_by_handling(spark, data_dir, Handling.SINGLE_ROW),
        envelope.wrap_single_row,
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful directory runs into raw JSON records, including labels that the typed schema would drop."""
    landed = _read_by_handling(spark, data_dir, Handling.DIRECTORY).counted()
    elements = records.explode_records(landed.good_pages(), landed.catalog)
    record = Json(col("record"))
    return elements.select(
        "run_id", "pos", record.kind.alias("record_kind"), record.text.alias("record")
    )


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's page and position in successful paged runs, preserving upstream order and duplicates."""
    landed = read_landed_with_fields(spark, data_dir, *PAGED_REPORTS).counted()
    identified = records.identified_records(
        landed.good_pages(), landed.catalog.with_only_fields()
    )
    return identified.select("run_id", "page_no", "pos", "report", "record_id")


def _read_by_handling(
    spark: SparkSession, data_dir: str, *handlings: Handling
) -> Landed:
    return read_landed_responses(
        spark, data_dir, *STANDARD_CATALOG.handled_as(*handlings).names
    )


def _extract_payloads(
    landed: Landed, unwrap: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    pages = unwrap(landed.counted().pages())
    return paging.good_pages(pages, landed.catalog).select(
        "run_id", "report", "payload_kind", "payload"
    )
