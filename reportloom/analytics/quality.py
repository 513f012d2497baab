"""Data quality checks on upstream records: profiling, schema drift and volume anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    bool_or,
    broadcast,
    col,
    concat,
    explode,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    percentile,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from reportloom.catalog import Catalog
from reportloom.functions.common import first_match
from reportloom.functions.json_values import Json
from reportloom.operators.keys import SERIES_KEY, SERIES_ORDER
from reportloom.operators.landed import Landed
from reportloom.operators.ordering import trailing_aggregate
from reportloom.operators.records import (
    RecordLayout,
    Slot,
    explode_records,
    record_array,
)
from reportloom.session import checkpointed

BASELINE_SNAPSHOTS = 5
# 2**14 registers: a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Maps each per-label count column to the JSON kinds it counts.
_JSON_KINDS_BY_COUNT_COLUMN = {
    "strings": ["string"],
    "numbers": ["number"],
    "booleans": ["boolean"],
    "nested": ["array", "object"],
    "nulls": ["null"],
}
# Maps each inferred type to its count column, in tie-break order.
_INFERRED_TYPES = {
    "string": "strings",
    "number": "numbers",
    "boolean": "booleans",
    "nested": "nested",
}


def detect_schema_drift(landed: Landed) -> DataFrame:
    """Find undeclared or absent field labels per tenant and report, with snapshot counts and first/last seen times.

    Each page is reduced to its distinct labels before the shuffle.
    """
    declared_labels = landed.catalog.per_report(
        lambda report: tuple(field.label for field in report.fields),
        lambda labels: lit(list(labels)),
    )
    objects = array_compact(record_array(landed.catalog, "map<string, struct<>>"))
    labels = transform(objects, lambda record: map_keys(record))
    run_columns = ("run_id", "tenant_id", "report", "requested_at")
    is_observed = col("place") < col("seen_count")
    return (
        landed.snapshot_pages(
            labels=labels,
            objects=size("labels"),
            seen=array_distinct(flatten("labels")),
        )
        .where(col("objects") > 0)
        .withColumn("seen_count", size("seen"))
        .select(
            "*",
            posexplode(concat("seen", declared_labels)).alias("place", "field_label"),
        )
        .groupBy(*run_columns, "field_label")
        .agg(
            bool_or(is_observed).alias("is_seen"),
            bool_or(~is_observed).alias("is_declared"),
        )
        .where("is_seen <> is_declared")
        .withColumn("drift", when(col("is_seen"), "undeclared").otherwise("absent"))
        .groupBy("tenant_id", "report", "field_label", "drift")
        .agg(
            F.count("*").alias("snapshots"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )


def infer_fields(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Count object records by JSON value kind for each report and label, and infer the type from the most frequent."""
    # Prepend a null entry to each record so the same pass also counts the records.
    entries = array_prepend(map_entries("record"), None)
    counts = checkpointed(
        explode_records(pages, catalog, "map<string, variant>", keep=["report"])
        .select("report", explode(entries).alias("member"))
        .groupBy(
            "report",
            col("member.key").alias("field_label"),
            Json(col("member.value")).kind.alias("kind"),
        )
        .count()
    )
    totals = counts.where(isnull("field_label")).select(
        "report", col("count").alias("records")
    )
    kind_counts = (
        F.sum(when(col("kind").isin(kinds), col("count")).otherwise(0)).alias(name)
        for name, kinds in _JSON_KINDS_BY_COUNT_COLUMN.items()
    )
    max_count = greatest(*_INFERRED_TYPES.values())
    return (
        counts.where(isnotnull("field_label"))
        .join(broadcast(totals), "report")  # Safe to broadcast: one row per report.
        .groupBy("report", "field_label")
        .agg(*kind_counts, (F.max("records") - F.sum("count")).alias("absent"))
        .withColumn(
            "inferred_type",
            first_match(
                (col(column) == max_count, name)
                for name, column in _INFERRED_TYPES.items()
            ),
        )
    )


def estimate_string_cardinality(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each string field's non-null count and HyperLogLog distinct estimate, for reports that have records."""
    string_fields = {
        report.name: [field for field in report.fields if field.type == "string"]
        for report in catalog
    }
    layout = RecordLayout(catalog.with_fields(string_fields))

    def build_field_stats(slot: Slot) -> Column:
        # Prefix every value because the sketch ignores empty strings.
        sketch = hll_sketch_agg(concat(lit("."), slot.name), _HLL_LG_CONFIG_K)
        return struct(
            layout.describe(slot, lambda field: field.name).alias("field_name"),
            F.count(slot.name).alias("filled"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return (
        pages.select("report", explode(layout.records).alias("record"))
        .select("report", *layout.typed_slots)
        .groupBy("report")
        .agg(array(*map(build_field_stats, layout.slots)).alias("fields"))
        .select("report", inline("fields"))
        .where(isnotnull("field_name"))
    )


def detect_volume_anomalies(snapshots: DataFrame) -> DataFrame:
    """Classify each snapshot's record count as shrunk, grown or normal against the rolling median of prior snapshots."""
    counts = snapshots.select(*SERIES_KEY, *SERIES_ORDER, "record_count")
    count = col("record_count")
    baseline = col("baseline")
    volume_status = (
        when(count < baseline / 2, "shrunk")
        .when(count > baseline * 2, "grown")
        .otherwise("normal")
    )
    return (
        trailing_aggregate(
            counts,
            SERIES_KEY,
            SERIES_ORDER,
            percentile(count, 0.5),
            BASELINE_SNAPSHOTS,
            "baseline",
        )
        .where(isnotnull(baseline))
        .select(
            "run_id",
            "tenant_id",
            "report",
            count,
            baseline,
            volume_status.alias("verdict"),
        )
    )
