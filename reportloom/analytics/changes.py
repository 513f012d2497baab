"""Change data capture between consecutive snapshots. Each run is a full extract of its report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    shiftleft,
    struct,
    when,
)

from reportloom.catalog import Catalog
from reportloom.functions.common import column
from reportloom.functions.money import sum_amounts
from reportloom.operators.keys import RUN_KEY, SERIES_KEY, SERIES_ORDER
from reportloom.operators.ordering import previous_value, running_sum


def compare_consecutive_snapshots(
    snapshots: DataFrame, records: DataFrame, state: Column
) -> DataFrame:
    """Return one row per snapshot and record id present in that snapshot or the previous one.

    ``before`` and ``after`` hold the non-null ``state`` of the id's last record in each snapshot, or null
    if the id is absent. Records without an id are dropped. Each record is joined to its own snapshot and the
    next, so a group covers one id across two runs, regardless of series length or tenant size.
    """
    run_pairs = previous_value(
        snapshots.select(*RUN_KEY),
        SERIES_KEY,
        SERIES_ORDER,
        "run_id",
        "previous_run_id",
    )
    run_lookup = run_pairs.withColumn(
        "holder", explode(array("run_id", "previous_run_id"))
    )
    is_current = col("holder") == col("run_id")
    position = shiftleft(col("page_no").cast("long"), 32) + col("pos")
    sides = {"before": ~is_current, "after": is_current}
    # Force a sort-merge join: Spark estimates the records' size from the compressed responses and might broadcast them.
    return (
        records.where(col("record_id") != "")
        .select(
            col("run_id").alias("holder"),
            "record_id",
            position.alias("place"),
            state.alias("state"),
        )
        .join(run_lookup.hint("merge"), "holder")
        .repartition("record_id", "run_id")
        .groupBy("record_id", *RUN_KEY, "previous_run_id")
        .agg(
            *(
                max_by("state", when(condition, col("place"))).alias(side)
                for side, condition in sides.items()
            )
        )
    )


def build_change_feed(
    snapshots: DataFrame, records: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots, with the changed fields of each update."""
    before, after = col("before"), col("after")

    def build_value_array(names: Sequence[str]) -> Column:
        return array(*(column(name).cast("string") for name in names))

    def diff_fields(names: Sequence[str]) -> Column:
        return concat_ws(
            ",",
            *(
                when(~equal_null(before[i], after[i]), name)
                for i, name in enumerate(names)
            ),
        )

    state = catalog.per_report(lambda report: tuple(report.columns), build_value_array)
    changed_fields = catalog.per_report(
        lambda report: tuple(report.columns), diff_fields
    )
    return (
        compare_consecutive_snapshots(snapshots, records, state)
        .where(~equal_null(before, after))
        .withColumn(
            "change",
            when(isnull(before), "insert")
            .when(isnull(after), "delete")
            .otherwise("update"),
        )
        .withColumn(
            "changed_fields",
            when(col("change") == "update", changed_fields).otherwise(""),
        )
        .select(
            "run_id",
            "record_id",
            "tenant_id",
            "report",
            "previous_run_id",
            "change",
            "changed_fields",
        )
    )


def build_partner_scd2(snapshots: DataFrame, partners: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each partner's name, login access and department, with one row per version.

    Each change closes the previous version, opens a new one, or both.
    """
    partner_key = ("tenant_id", "internalId")
    changes = (
        compare_consecutive_snapshots(
            snapshots, partners, struct("name", "hasLoginAccess", "departamento")
        )
        .where(~equal_null("before", "after"))
        .select(
            "tenant_id",
            col("record_id").alias("internalId"),
            *SERIES_ORDER,
            "after",
            isnotnull("before").alias("closes"),
            isnotnull("after").cast("int").alias("opens"),
        )
    )
    is_start = col("is_start")
    versions_opened = col("opened")
    requested_at = col("requested_at")
    return (
        running_sum(changes, partner_key, SERIES_ORDER, "opens", "opened")
        .withColumn("is_start", explode(lit([True, False])))
        .where("IF(is_start, opens = 1, closes)")
        .withColumn(
            "version_no",
            when(is_start, versions_opened)
            .otherwise(versions_opened - col("opens"))
            .cast("int"),
        )
        .groupBy(*partner_key, "version_no")
        .agg(
            any_value(when(is_start, col("after")), True).alias("state"),
            F.max(when(is_start, requested_at)).alias("valid_from"),
            F.max(when(~is_start, requested_at)).alias("valid_to"),
        )
        .select(*partner_key, "version_no", "state.*", "valid_from", "valid_to")
    )


def aggregate_stage_transitions(
    snapshots: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Count opportunity stage transitions and sum their amounts, per tenant and pair of stages."""
    return (
        compare_consecutive_snapshots(
            snapshots, opportunities, struct("stage", "amount")
        )
        .where("before.stage <> after.stage")
        .groupBy(
            "tenant_id",
            col("before.stage").alias("from_stage"),
            col("after.stage").alias("to_stage"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("record_id").alias("opportunities"),
            sum_amounts("after.amount").alias("amount"),
        )
    )
