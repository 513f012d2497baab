"""Validate each response independently and classify failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    exists,
    ifnull,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from reportloom.catalog import Catalog, Handling
from reportloom.functions.common import built_once, lookup
from reportloom.functions.json_text import member, build_json_object, to_json_string
from reportloom.functions.json_values import Json
from reportloom.operators.columns import with_scope
from reportloom.operators.envelope import (
    DOCUMENT,
    check_success,
    decode_responses,
    exceeded_limit,
    read_payload,
)
from reportloom.operators.matrix import has_malformed_period, read_periods

FAULT_MESSAGES = {
    "missing_page": "no response has landed",
    "transport": "no whole reply came",
    "http": "upstream answered with an error status",
    "invalid_json": "the reply is not valid JSON",
    "bad_shape": "the reply does not have the shape of this report",
    "upstream": "upstream reported a failure",
    "page_cap": "the run needs more pages than the cap allows",
}

# Pagination metadata that upstream reports on each page, mapped to SQL types.
REPORTED_FIELDS = {
    "chunk": "int",
    "count": "bigint",
    "totalRecords": "bigint",
    "totalChunks": "int",
}

# Handlings whose clients expect `"success": false` in error responses.
_ERRORS_WITH_SUCCESS = (
    Handling.DIRECTORY,
    Handling.DATA_ONLY,
    Handling.SINGLE_ROW,
    Handling.UNCHANGED,
)

VALIDATION_COLUMNS = (
    "fault",
    "detail",
    "error_json",
    "exceeds",
    "leads_on",
    "declined",
    "record_count",
    *REPORTED_FIELDS,
)


def validate_attempts(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode every response and add ``scope`` and the ``VALIDATION_COLUMNS``, without a shuffle.

    ``fault`` is the first applicable code in ``FAULT_MESSAGES`` and ``detail`` is the upstream error
    message. ``error_json`` is a failure envelope's truthy ``error`` of any type; paged reports also keep 0 and false.
    ``exceeds`` is the limit that prevented parsing. ``leads_on`` is true for a valid page that has a next
    page. Spark prunes unused columns, so jobs that do not need records never shuffle
    response bodies.
    """
    decoded = (
        responses.transform(with_scope, catalog)
        .transform(decode_responses)
        .transform(check_success)
    )
    if catalog.handled_as(Handling.MATRIX).reports:
        decoded = read_periods(decoded, catalog)
    return (
        decoded.withColumns(_validation_columns(catalog) | _reported_columns())
        .transform(enforce_page_cap, catalog)
        .withColumns(
            {
                "leads_on": col("has_next") & isnull("fault"),
                **_fault_detail_columns(catalog),
            }
        )
    )


def enforce_page_cap(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Set the ``page_cap`` fault on valid pages whose next page exceeds the cap, so no run is silently truncated."""
    exceeds_cap = (col("page_no") >= catalog.page_cap) & col("has_next")
    return pages.withColumn("fault", ifnull("fault", when(exceeds_cap, "page_cap")))


def apply_page_cap(validated: DataFrame, catalog: Catalog) -> DataFrame:
    """Apply the catalog's current page cap to stored validation results, which may have used a different cap."""
    has_next = col("leads_on") | col("fault").eqNullSafe("page_cap")
    uncapped = validated.withColumns(
        {"has_next": has_next, "fault": nullif("fault", lit("page_cap"))}
    )
    capped = enforce_page_cap(uncapped, catalog)
    return capped.withColumn("leads_on", col("has_next") & isnull("fault")).drop(
        "has_next"
    )


def collect_errors(runs: DataFrame) -> DataFrame:
    """Build the errors table: one row per failed run, with the failing page and a readable message."""
    return runs.where(isnotnull("code")).select(
        "run_id",
        "tenant_id",
        "report",
        col("stop_page").alias("page_no"),
        lit(False).alias("success"),
        "code",
        "detail",
        error_message().alias("error"),
    )


@built_once
def error_message() -> Column:
    """Format a failed run's page, fault and detail. A non-string ``error``, such as a code, is rendered as JSON."""
    page = concat(lit("Page "), "stop_page")
    limit_message = concat(lit("the reply exceeds the limit of "), "exceeds")
    fault_message = ifnull(limit_message, lookup(FAULT_MESSAGES, col("code")))
    return concat_ws(": ", page, fault_message, ifnull("detail", "error_json"))


def error_object(catalog: Catalog) -> Column:
    """Build a failed run's client-facing JSON, using the upstream error if it is passed through, else our message."""
    is_directory = catalog.report_is(
        lambda report: report.handling is Handling.DIRECTORY
    )
    message = ifnull(when(col("code") == "http", col("detail")), error_message())
    error = ifnull(when(is_directory, col("error_json")), to_json_string(message))
    success = when(
        catalog.report_is(lambda report: report.handling in _ERRORS_WITH_SUCCESS),
        "false",
    )
    return build_json_object(member("success", success), member("error", error))


@built_once
def delivery_fault() -> Column:
    """Classify the faults common to all reports: transport errors, HTTP errors and invalid JSON."""
    return (
        when(isnotnull("transport_error") | isnull("status"), "transport")
        .when(~col("status").between(200, 299), "http")
        .when(~col("valid"), "invalid_json")
    )


def records_in(payload: Json) -> Column:
    """Count the records in a payload: the length of an array, one for an object, otherwise zero."""
    return ifnull(payload.length, payload.is_object.cast("int"))


@built_once
def _validation_columns(catalog: Catalog) -> dict[str, Column]:
    return {
        "fault": ifnull(delivery_fault(), catalog.per_handling(_content_fault)),
        "has_next": catalog.per_report(lambda report: report.is_paged, _has_next),
        "record_count": catalog.per_handling(_record_count).cast("bigint"),
    }


@built_once
def _reported_columns() -> dict[str, Column]:
    return {
        name: DOCUMENT[name].whole_number(sql_type)
        for name, sql_type in REPORTED_FIELDS.items()
    }


@built_once
def _fault_detail_columns(catalog: Catalog) -> dict[str, Column]:
    # A feed's HTTP error bodies are never passed through.
    include_body = catalog.report_is(
        lambda report: report.handling is not Handling.UNCHANGED
    )
    fault, error = col("fault"), DOCUMENT["error"]
    include_error = error.is_truthy | (
        catalog.report_is(lambda report: report.is_paged) & ~error.is_blank
    )
    detail = (
        when(fault == "transport", col("transport_error"))
        .when((fault == "http") & include_body, nullif("body", lit("")))
        .when(fault == "upstream", col("upstream_error"))
    )
    return {
        "detail": detail,
        "error_json": when((fault == "upstream") & include_error, error.text),
        "exceeds": when(fault == "invalid_json", exceeded_limit()),
    }


@built_once
def _has_next(is_paged: bool) -> Column:
    return DOCUMENT["hasNextChunk"].is_truthy if is_paged else lit(False)


@built_once
def _record_count(handling: Handling) -> Column:
    return (
        lit(1)
        if handling is Handling.SINGLE_ROW
        else read_payload(handling, records_in)
    )


@built_once
def _content_fault(handling: Handling) -> Column:
    if handling is Handling.UNCHANGED:
        return lit(None)
    fault = when(col("doc_kind") == "null", "bad_shape")
    if handling in (Handling.PAGED, Handling.DIRECTORY):
        fault = fault.when(col("declined"), "upstream")
    if handling in (Handling.DIRECTORY, Handling.MATRIX):
        fault = fault.when(
            read_payload(
                handling, lambda payload: ~payload.is_array & payload.is_truthy
            ),
            "bad_shape",
        )
    if handling is Handling.DIRECTORY:
        elements = read_payload(
            handling, lambda payload: payload.cast("array<variant>")
        )
        fault = fault.when(
            exists(elements, lambda element: is_variant_null(element)), "bad_shape"
        )
    if handling is Handling.MATRIX:
        fault = fault.when(has_malformed_period(), "bad_shape")
    return fault
