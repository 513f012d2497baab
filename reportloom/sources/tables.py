"""Schemas and readers for the input tables.

A table is read from ``NAME.parquet``, falling back to the store that a scan or landing job wrote to subfolder ``NAME``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from reportloom.catalog import (
    MAX_PAGES,
    PARTNER_FIELDS,
    STANDARD_CATALOG,
    Catalog,
    Field,
    Handling,
    Report,
)
from reportloom.folders import HadoopFolder
from reportloom.operators.landed import Landed
from reportloom.session import configure
from reportloom.sinks.store import Store

SCHEMAS = {
    "responses": """response_id bigint, run_id bigint, tenant_id bigint, report string, subsidiary string,
        requested_at timestamp_ntz, page_no int, status int, body string, transport_error string,
        fetched_at timestamp_ntz, elapsed_ms int""",
    "report_requests": "run_id bigint, tenant_id bigint, report string, subsidiary string, requested_at timestamp_ntz",
    "report_catalog": """report string, handling string, endpoint string, script_id string, deploy_id string,
        needs_auth boolean, takes_subsidiary boolean, chunk_size int, max_chunks int, timeout_ms int""",
    "account_endpoints": "tenant_id bigint, report string, endpoint string, script_id string, deploy_id string",
    "report_fields": """report string, field_no int, field_label string, field_name string, field_type string,
        is_required boolean, is_record_id boolean""",
    "order_lines": """line_id bigint, tenant_id bigint, subsidiary string, doc_no string, doc_date date,
        sales_region string, item string, quantity int, amount double, billed string, memo string""",
}

# The catalog and field list are collected to the driver to build columns and expressions.
MAX_SETTINGS_ROWS = 10_000


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    configure(spark)
    store = _find_store(spark, data_dir, table_name)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    df = (
        store.read(table_name)
        if store
        else spark.read.schema(schema).parquet(table_path(data_dir, table_name))
    )
    return df if df.columns == schema.names else df.select(schema.names)


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether an input table exists."""
    if store := _find_store(spark, data_dir, table_name):
        return table_name in store.table_names()
    return HadoopFolder(spark, str(data_dir)).exists(f"{table_name}.parquet")


def check_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Validate table schemas and raise one error listing all mismatches. Extra columns are allowed."""
    mismatches = []
    for name in names:
        store = _find_store(spark, data_dir, name)
        actual_types = dict(
            (
                store.read(name)
                if store
                else spark.read.parquet(table_path(data_dir, name))
            ).dtypes
        )
        for column in StructType.fromDDL(SCHEMAS[name]):
            expected = column.dataType.simpleString()
            actual = actual_types.get(column.name, "missing")
            if actual != expected:
                mismatches.append(
                    f"{name}.{column.name} should be {expected} but is {actual}"
                )
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def read_fields(spark: SparkSession, data_dir: str) -> dict[str, list[Field]]:
    """Read each report's declared fields, ordered by ``field_no``."""
    fields: dict[str, list[Field]] = {}
    for row in sorted(
        _collect_settings(spark, data_dir, "report_fields"),
        key=lambda row: row.field_no,
    ):
        field = Field(
            row.field_label,
            row.field_name,
            row.field_type,
            row.is_required,
            row.is_record_id,
        )
        fields.setdefault(row.report, []).append(field)
    return fields


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the report definitions from ``report_catalog``, without their fields."""
    rows = sorted(
        _collect_settings(spark, data_dir, "report_catalog"), key=lambda row: row.report
    )
    return Catalog(
        tuple(
            Report(
                r.report,
                Handling(r.handling),
                r.takes_subsidiary,
                r.max_chunks or MAX_PAGES,
            )
            for r in rows
        )
    )


def read_publishing_catalog(
    spark: SparkSession, data_dir: str, reports: Sequence[str] | None = None
) -> Catalog:
    """Read the given reports (default: all) with their published fields. ``partners`` has a fixed field list."""
    catalog = read_catalog(spark, data_dir).with_fields(
        read_fields(spark, data_dir) | {"partners": PARTNER_FIELDS}
    )
    return catalog.only(*reports) if reports else catalog


def read_standard_catalog(spark: SparkSession, data_dir: str, *reports: str) -> Catalog:
    """Return the given standard reports (default: all), with page limits from ``report_catalog`` if it exists."""
    catalog = STANDARD_CATALOG.only(*reports) if reports else STANDARD_CATALOG
    if not (catalog.has_paged and has_table(spark, data_dir, "report_catalog")):
        return catalog
    page_limits = {
        report.name: report.max_pages for report in read_catalog(spark, data_dir)
    }
    return Catalog(
        tuple(
            replace(report, max_pages=page_limits.get(report.name, report.max_pages))
            for report in catalog
        )
    )


def read_landed_responses(spark: SparkSession, data_dir: str, *reports: str) -> Landed:
    """Read the landed responses for the given standard reports (default: all)."""
    landed = Landed(
        read_table(spark, data_dir, "responses"),
        read_standard_catalog(spark, data_dir, *reports),
    )
    return landed.only(*reports) if reports else landed


def read_landed_with_fields(
    spark: SparkSession, data_dir: str, *reports: str
) -> Landed:
    """Like :func:`read_landed_responses`, with fields from ``report_fields``. Defaults to reports that have fields."""
    fields = read_fields(spark, data_dir)
    landed = read_landed_responses(
        spark,
        data_dir,
        *(reports or (name for name in STANDARD_CATALOG.names if name in fields)),
    )
    return replace(landed, catalog=landed.catalog.with_fields(fields))


def _find_store(spark: SparkSession, data_dir: str, table_name: str) -> Store | None:
    folder = HadoopFolder(spark, str(data_dir))
    use_store = not folder.exists(f"{table_name}.parquet") and folder.exists(table_name)
    return Store(spark, f"{data_dir}/{table_name}") if use_store else None


def _collect_settings(spark: SparkSession, data_dir: str, table_name: str) -> list[Row]:
    rows = read_table(spark, data_dir, table_name).take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"{table_name} has more than {MAX_SETTINGS_ROWS} rows, too many for a table of settings"
        )
    return rows
