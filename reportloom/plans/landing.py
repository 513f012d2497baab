"""Deduplicate raw deliveries into a landing table with one response per run and page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    md5,
    octet_length,
    struct,
    when,
)

from reportloom.catalog import DEFAULT_SUBSIDIARY, STANDARD_CATALOG, Catalog
from reportloom.operators.columns import with_scope
from reportloom.operators.keys import ATTEMPT_ORDER
from reportloom.operators.landed import Landed
from reportloom.operators.paging import latest_attempts
from reportloom.sinks.formats import Table
from reportloom.sinks.store import Store, with_deletes
from reportloom.sources.tables import read_table

# Run and page identify a row. The other key columns are included to enable predicate pushdown on them.
LANDING = Table(
    "responses",
    partition_by=("report", "scope_folder"),
    key=("run_id", "page_no", "report", "scope_folder", "requested_at"),
)


def land_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the latest attempt for each page and return stored and dropped counts per report and scope.

    A later delivery to the same ``out_dir`` is upserted by run and page: an older attempt never replaces a newer one,
    and reloading the same rows is a no-op.
    """
    responses = read_table(spark, data_dir, "responses")
    store = Store(spark, out_dir)
    upsert_responses(store, Landed(responses))
    return _summarize_delivery(store.read(LANDING.name), responses)


def upsert_responses(store: Store, landed: Landed) -> None:
    """Upsert pages that are new or newer than the stored attempt. Bodies are copied without parsing."""
    scoped = with_scope(landed.responses, landed.catalog).withColumn(
        "scope_folder", _scope_folder_name(col("scope"))
    )
    updates = latest_attempts(scoped, landed.catalog)
    if LANDING.name in store.table_names():
        stored = store.read_during(LANDING.name, landed.responses, "requested_at")
        stored_attempts = stored.select(
            "run_id",
            "page_no",
            struct(*ATTEMPT_ORDER).alias("held"),
            col("scope_folder").alias("held_in"),
        )
        newer_attempts = updates.join(
            stored_attempts, ["run_id", "page_no"], "left"
        ).where(isnull("held") | (struct(*ATTEMPT_ORDER) > col("held")))
        if newer_attempts.isEmpty():
            return
        # If a retry changes the subsidiary, delete the previous attempt from its old partition.
        stale_rows = newer_attempts.where("held_in <> scope_folder").withColumn(
            "scope_folder", col("held_in")
        )
        updates = with_deletes(
            newer_attempts.select(scoped.columns), stale_rows.select(*LANDING.key)
        )
    with store.load("delivery") as load:
        load.write({LANDING: updates})
    store.compact()


def read_landing(
    store: Store,
    report: str,
    subsidiary: str | None = None,
    catalog: Catalog = STANDARD_CATALOG,
) -> Landed:
    """Read one report's stored pages, filtered by subsidiary if applicable. All other partitions are pruned."""
    scope = lit(
        (subsidiary or DEFAULT_SUBSIDIARY) if catalog[report].takes_subsidiary else ""
    )
    partition_filter = (col("report") == report) & (
        col("scope_folder") == _scope_folder_name(scope)
    )
    pages = store.read(LANDING.name, partition_filter).where(col("scope") == scope)
    return Landed(pages.drop("scope", "scope_folder"), catalog).only(report)


def _summarize_delivery(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Summarize the stored responses and count the rows dropped from the delivery, per report and scope."""
    delivered = (
        with_scope(delivery, STANDARD_CATALOG)
        .groupBy("report", "scope")
        .agg(count("*").alias("delivered"))
    )
    delivered_ids = delivery.select(
        "response_id", lit(True).alias("in_delivery")
    ).distinct()
    return (
        stored.withColumn("body_bytes", octet_length("body"))
        .drop("body")
        .join(delivered_ids, "response_id", "left")
        .groupBy("report", "scope")
        .agg(
            count_distinct("run_id").alias("runs"),
            count("*").alias("pages"),
            F.sum("body_bytes").alias("body_bytes"),
            F.max("fetched_at").alias("last_fetched_at"),
            count("in_delivery").alias("kept"),
        )
        .join(delivered, ["report", "scope"], "full")
        .fillna(0)
        .withColumn("dropped_rows", col("delivered") - col("kept"))
        .drop("delivered", "kept")
    )


def _scope_folder_name(scope: Column) -> Column:
    """Build a path-safe partition value for a scope. The prefix keeps "", "2" and "02" distinct in every reader."""
    return concat(
        lit("s"), when(scope.rlike(r"\A[0-9]{0,20}\z"), scope).otherwise(md5(scope))
    )
