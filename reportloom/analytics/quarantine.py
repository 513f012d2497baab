"""Validate records against their declared schema and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from reportloom.functions.common import built_once
from reportloom.functions.json_text import coalesce_json_null
from reportloom.operators.records import RecordLayout, Slot, record_array

_RECORD_POSITION_COLUMNS = ("run_id", "tenant_id", "page_no", "pos")


def validate_records(pages: DataFrame, layout: RecordLayout) -> DataFrame:
    """Validate the records of all reports in one pass, returning each slot's typed value and any ``violations``.

    A violation holds a field name and an error code: "required" for a blank value in a required field, or
    "wrong_type" for a non-blank value that cannot be cast. A record that is not a JSON object gets a single
    "not_object" violation. Records with violations also keep their ``record_json``.
    """
    required_flags = {
        _required(slot): layout.describe(slot, lambda field: field.is_required)
        for slot in layout.slots
    }
    zipped_records = arrays_zip(
        record_array(layout.catalog, "variant").alias("element"),
        layout.records.alias("record"),
    )
    is_object = isnotnull("record")
    is_invalid = ~is_object | isnotnull(
        coalesce(*map(_problem_column_name, layout.slots))
    )
    not_object_violations = array(_violation_struct(lit(""), lit("not_object")))
    violations = when(is_object, _field_violations(layout)).otherwise(
        not_object_violations
    )
    return (
        pages.withColumns(required_flags)
        .select("*", posexplode(zipped_records).alias("pos", "forms"))
        .select(*_RECORD_POSITION_COLUMNS, "report", *required_flags, "forms.*")
        .select("*", *layout.typed_slots)
        .select("*", *map(_problem, layout.slots))
        .select(
            *_RECORD_POSITION_COLUMNS,
            "report",
            *(slot.name for slot in layout.slots),
            when(is_invalid, violations).alias("violations"),
            when(is_invalid, coalesce_json_null(to_json("element"))).alias(
                "record_json"
            ),
        )
    )


def get_valid_records(
    validated: DataFrame, layout: RecordLayout, report: str
) -> DataFrame:
    """Return a report's records that passed validation, with one column per field."""
    columns = (
        col(slot.name).alias(field.name)
        for slot, field in layout.fields[report].items()
    )
    return validated.where((col("report") == report) & isnull("record_json")).select(
        *_RECORD_POSITION_COLUMNS, *columns
    )


def get_quarantined_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their violations and JSON."""
    return validated.where(isnotnull("record_json")).select(
        *_RECORD_POSITION_COLUMNS, "report", "violations", "record_json"
    )


def _required(slot: Slot) -> str:
    return f"{slot.name}_required"


def _problem_column_name(slot: Slot) -> str:
    return f"{slot.name}_problem"


@built_once
def _problem(slot: Slot) -> Column:
    typed_value = col(slot.name)
    raw_is_blank = slot.raw(col("record")).is_blank
    required_error = when(col(_required(slot)), "required")
    error_code = when(
        isnull(typed_value), when(raw_is_blank, required_error).otherwise("wrong_type")
    )
    # A non-null decimal or date cannot come from a blank value, and a blank string is detectable from its typed value.
    if slot.type not in ("decimal", "date"):
        error_code = error_code.when(
            typed_value == "" if slot.type == "string" else raw_is_blank, required_error
        )
    return error_code.alias(_problem_column_name(slot))


def _field_violations(layout: RecordLayout) -> Column:
    def build_violation(slot: Slot) -> Column:
        error_code = col(_problem_column_name(slot))
        return when(
            isnotnull(error_code),
            _violation_struct(
                layout.describe(slot, lambda field: field.name), error_code
            ),
        )

    # Unlike array_compact, array_except keeps the entire validation in whole-stage codegen.
    return array_except(array(*map(build_violation, layout.slots)), array(lit(None)))


def _violation_struct(field_name: Column, error_code: Column) -> Column:
    return struct(field_name.alias("field_name"), error_code.alias("problem"))
