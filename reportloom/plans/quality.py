"""Data quality checks that compare upstream data with the declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from reportloom.analytics import quality, quarantine
from reportloom.catalog import STANDARD_CATALOG
from reportloom.operators.landed import IS_SNAPSHOT
from reportloom.operators.records import RecordLayout
from reportloom.session import scratch_table
from reportloom.sinks.formats import Table
from reportloom.sinks.store import Store, publish_table
from reportloom.sources.published import read_runs
from reportloom.sources.tables import (
    read_landed_with_fields,
    read_landed_responses,
    read_table,
)

QUARANTINE = Table("quarantine")

# These reports use weeks as JSON keys instead of field labels.
_KEYED_BY_WEEK = ("cash_inflow", "entered_orders")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which field labels each tenant's upstream added, dropped or renamed, and when.

    One row per tenant, report and label that was undeclared or missing in any snapshot. A rename produces one of each.
    """
    return quality.detect_schema_drift(read_landed_with_fields(spark, data_dir))


def infer_record_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each report's record schema from all its snapshots and publish it as ``inferred_fields``.

    One row per report and label, with the record count for each JSON type and the most likely field type.
    """
    landed = read_landed_responses(
        spark,
        data_dir,
        *(name for name in STANDARD_CATALOG.names if name not in _KEYED_BY_WEEK)
    )
    fields = quality.infer_fields(landed.counted().snapshot_pages(), landed.catalog)
    return publish_table(fields, "inferred_fields", out_dir)


def quarantine_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid records to their report's typed table and invalid ones, with their raw JSON, to ``quarantine``.

    Returns the violations. A record is quarantined if it is not an object, lacks a required value, or has a value
    that cannot be cast. Quarantined records do not fail their run.
    """
    landed = read_landed_with_fields(spark, data_dir).counted()
    layout = RecordLayout(landed.catalog)
    with scratch_table(
        quarantine.validate_records(landed.snapshot_pages(), layout), "report"
    ) as validated:
        outputs = {
            Table(report): quarantine.get_valid_records(validated, layout, report)
            for report in landed.catalog.names
        }
        store = Store(spark, out_dir).publish(
            {**outputs, QUARANTINE: quarantine.get_quarantined_records(validated)}
        )
    violations = store.read(QUARANTINE.name).select("*", inline("violations"))
    return violations.select(
        "run_id", "page_no", "pos", "field_name", "report", "problem"
    )


def field_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each declared string field, to distinguish identifiers from categorical fields.

    One row per report and field, across all snapshots, with an exact value count and a distinct count within about 1%.
    """
    landed = read_landed_with_fields(spark, data_dir).counted()
    string_fields = read_table(spark, data_dir, "report_fields").where(
        "field_type = 'string'"
    )
    estimates = quality.estimate_string_cardinality(
        landed.snapshot_pages(), landed.catalog
    )
    return (
        string_fields.select("report", "field_name")
        .join(estimates, ["report", "field_name"], "left")
        .fillna(0)
    )


def volume_anomalies(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Flag successful snapshots whose record count is unusually low or high for their series.

    One row per snapshot after the first in its series, compared with the median of up to five preceding snapshots.
    """
    return quality.detect_volume_anomalies(
        read_runs(spark, data_dir, published_dir).where(IS_SNAPSHOT)
    )
