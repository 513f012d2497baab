"""Build each run's reply: the HTTP status and JSON body that a workbook's web query expects."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    ifnull,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from reportloom.catalog import Field, Handling
from reportloom.functions.field_types import as_flag
from reportloom.functions.json_text import build_json_array, member, build_json_object
from reportloom.functions.json_values import Json, members_type
from reportloom.operators.envelope import DATA, payload_text
from reportloom.operators.faults import error_object
from reportloom.operators.landed import Landed
from reportloom.operators.matrix import matrix_json, weekly_amounts
from reportloom.sinks.bundles import bundled_runs
from reportloom.sinks.formats import Table

REPLIES = Table("replies", "json", partition_by=("report",), nested="body")

# The only two HTTP statuses returned to clients.
OK, FAILED = 200, 500

_OUTCOME_COLUMNS = (
    "run_id",
    "tenant_id",
    "report",
    "requested_at",
    "stop_page",
    "code",
    "record_count",
)


def build_replies(landed: Landed, requests: DataFrame) -> DataFrame:
    """Return one row per run with its ``status`` and report-specific JSON ``body``, including runs with no response."""
    return build_replies_with_outcomes(landed, requests).select(
        "run_id", "report", "status", "body"
    )


def build_replies_with_outcomes(landed: Landed, requests: DataFrame) -> DataFrame:
    """Like :func:`build_replies`, plus ``stop_page``, ``code`` and ``record_count`` from the same decoding pass."""
    catalog = landed.catalog
    builders = [
        (catalog.handled_as(Handling.PAGED), _bundle_replies),
        (catalog.handled_as(Handling.MATRIX), _matrix_replies),
        (
            catalog.handled_as(*set(Handling) - {Handling.PAGED, Handling.MATRIX}),
            _single_replies,
        ),
    ]
    reply_dfs = (
        build(landed.only(*reports.names))
        for reports, build in builders
        if reports.names
    )
    replies = reduce(
        DataFrame.union, reply_dfs, _unanswered_replies(landed, requests)
    ).toDF(*_OUTCOME_COLUMNS, "body")
    return replies.withColumn("status", when(isnull("code"), OK).otherwise(FAILED))


def _unanswered_replies(landed: Landed, requests: DataFrame) -> DataFrame:
    null_error_cols = dict.fromkeys(
        ("detail", "error_json", "exceeds"), lit(None).cast("string")
    )
    return (
        requests.where(col("report").isin(landed.catalog.names))
        .join(landed.responses.select("run_id").distinct(), "run_id", "left_anti")
        .withColumns(
            {"stop_page": lit(1), "code": lit("missing_page"), **null_error_cols}
        )
        .withColumn("record_count", lit(0).cast("bigint"))
        .select(*_OUTCOME_COLUMNS, error_object(landed.catalog))
    )


def _bundle_replies(landed: Landed) -> DataFrame:
    return bundled_runs(landed).select(*_OUTCOME_COLUMNS, "bundle")


def _matrix_replies(landed: Landed) -> DataFrame:
    """Build matrix replies. Failed runs pass through with null periods to avoid decoding again for their faults."""
    counted = landed.counted()
    repartitioned = replace(
        counted,
        responses=counted.responses.repartition(landed.tasks_to_expand(), "run_id"),
    )
    runs = _unpaged_runs(repartitioned).withColumn(
        "periods", when(isnull("code"), col("periods"))
    )
    run_cols = (*_OUTCOME_COLUMNS, "failure")
    return matrix_json(weekly_amounts(runs, run_cols), run_cols).select(
        *_OUTCOME_COLUMNS, ifnull("failure", "matrix")
    )


def _single_replies(landed: Landed) -> DataFrame:
    catalog = landed.catalog
    directory_body = catalog.per_report(
        lambda r: r.fields if r.handling is Handling.DIRECTORY else None,
        _directory_json,
    )
    body = coalesce("failure", directory_body, catalog.per_handling(payload_text))
    return _unpaged_runs(landed.counted()).select(*_OUTCOME_COLUMNS, body)


def _unpaged_runs(counted: Landed) -> DataFrame:
    """Return each run's single decoded page and outcome. For failed runs, ``failure`` holds the error object."""
    has_failed = isnotnull("code")
    return (
        counted.pages()
        .withColumnsRenamed({"page_no": "stop_page", "fault": "code"})
        .withColumn("record_count", when(has_failed, 0).otherwise(col("record_count")))
        .withColumn("failure", when(has_failed, error_object(counted.catalog)))
    )


def _directory_json(fields: tuple[Field, ...]) -> Column:
    def build_entry(record: Column) -> Column:
        return build_json_object(
            *(
                member(field.name, _entry_value(field, Json(record[field.label])))
                for field in fields
            )
        )

    records = DATA.cast(f"array<{members_type(field.label for field in fields)}>")
    return build_json_object(
        member("success", lit("true")),
        member("count", col("record_count").cast("string")),
        member("data", build_json_array(transform(records, build_entry))),
    )


def _entry_value(field: Field, value: Json) -> Column:
    """Return a directory field's value as JSON text.

    Unlike a typed column, the value keeps its JSON type and is omitted if upstream omitted it.
    Only ``flag`` and ``string_or_blank`` fields are normalized.
    """
    if field.type == "flag":
        return as_flag(value).cast("string")
    if field.type == "string_or_blank":
        return when(value.is_truthy, value.text).otherwise('""')
    return value.text
