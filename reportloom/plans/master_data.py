"""Build master tables, history tables and change feeds from full-snapshot reports."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    ifnull,
    lit,
    max_by,
    struct,
    when,
)

from reportloom.analytics import changes
from reportloom.catalog import PARTNER_FIELDS
from reportloom.functions.common import to_utc_ntz
from reportloom.functions.json_values import Json
from reportloom.operators.hierarchy import resolve_root_ancestors
from reportloom.operators.keys import SERIES_ORDER
from reportloom.operators.landed import Landed, TypedPages
from reportloom.operators.records import keyed_records
from reportloom.session import checkpointed
from reportloom.sinks.formats import Table
from reportloom.sinks.store import Store, publish_table
from reportloom.sources.published import read_records
from reportloom.sources.tables import read_landed_with_fields, read_landed_responses

CUSTOMERS = Table("customers", key=("tenant_id", "customer_id"))
CURRENT_EXTRACTS = Table("current_extracts", key=("tenant_id",))
ITEM_SALES = Table("item_sales", key=("tenant_id", "line_ref"))

_CHANGE_FEED_REPORTS = ("customers", "sales_orders", "general_ledger")
_ITEM_REPORTS = ("region_item_sales_accumulated", "region_item_sales")


def customers_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutover: str = "2026-03-01",
) -> DataFrame:
    """Backfill the customer master from runs requested before ``cutover``, then upsert the remaining runs.

    Returns the master: one row per tenant and customer ever seen, with its latest attributes. ``is_active`` is false
    if the customer is missing from the tenant's current extract.
    """
    landed = read_landed_with_fields(spark, data_dir, "customers")
    store = Store(spark, out_dir)
    before_cutover = col("requested_at") < to_utc_ntz(cutover)
    for batch_filter in (before_cutover, ~before_cutover):
        upsert_customers(
            store, replace(landed, responses=landed.responses.where(batch_filter))
        )
    return store.read(CUSTOMERS.name).select(
        "tenant_id",
        *landed.catalog["customers"].columns,
        col("first_seen.run_id").alias("first_run_id"),
        col("last_seen.run_id").alias("last_run_id"),
        "is_active",
    )


def upsert_customers(store: Store, landed: Landed) -> None:
    """Merge complete customer runs into the stored master. Customers no longer present are marked inactive.

    The merge uses only min and max in series order, so it is idempotent and independent of load order.
    Only the tenants in the load are rewritten.
    """
    with store.load("customers") as load, landed.typed() as typed:
        load.write(
            {
                CURRENT_EXTRACTS: _current_extracts(
                    store, CURRENT_EXTRACTS, typed.snapshots()
                )
            }
        )
        tenants = load.read(CURRENT_EXTRACTS.name)
        master = _merge_customers(store, typed, tenants).join(tenants, "tenant_id")
        is_active = col("last_seen") == col("current")
        load.write(
            {CUSTOMERS: master.withColumn("is_active", is_active).drop("current")}
        )
    store.compact()


def _current_extracts(store: Store, table: Table, snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot across this and earlier loads for each tenant in ``snapshots``."""
    latest = snapshots.groupBy("tenant_id").agg(
        F.max(struct(*SERIES_ORDER)).alias("current")
    )
    if table.name not in store.table_names():
        return latest
    stored = store.read(table.name).withColumnRenamed("current", "earlier")
    joined = latest.join(stored, "tenant_id", "left")
    return joined.select("tenant_id", greatest("current", "earlier").alias("current"))


def _merge_customers(store: Store, typed: TypedPages, tenants: DataFrame) -> DataFrame:
    attribute_cols = [
        name for name in typed.catalog["customers"].columns if name not in CUSTOMERS.key
    ]
    seen_cols = (
        struct(*SERIES_ORDER).alias(name) for name in ("first_seen", "last_seen")
    )
    records = typed.records().where(col("customer_id") != "")
    versions = records.select(
        *CUSTOMERS.key, *attribute_cols, *seen_cols, "page_no", "pos"
    )
    if CUSTOMERS.name in store.table_names():
        stored = store.read(CUSTOMERS.name).join(tenants, "tenant_id", "left_semi")
        versions = versions.unionByName(
            stored.drop("is_active"), allowMissingColumns=True
        )
    return (
        versions.groupBy(*CUSTOMERS.key)
        .agg(
            max_by(
                struct(*attribute_cols), struct("last_seen", "page_no", "pos")
            ).alias("details"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(*CUSTOMERS.key, "details.*", "first_seen", "last_seen")
    )


def item_sales_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each tenant's accumulated sales lines, then upsert the lines from its recent report.

    Returns one row per tenant and line in either report, with all values from the most recently requested one.
    ``in_both`` is true only if the current snapshots of both reports contain the line.
    """
    landed = read_landed_with_fields(spark, data_dir, *_ITEM_REPORTS)
    store = Store(spark, out_dir)
    for report in _ITEM_REPORTS:
        upsert_item_sales(store, landed.only(report))
    lines = store.read(ITEM_SALES.name).withColumn("in_both", lit(True))
    for report in _ITEM_REPORTS:
        with_current = lines.join(
            store.read(_current_extracts_table(report).name), "tenant_id", "left"
        )
        in_current_snapshot = ifnull(
            col("last_in")[report] == col("current"), lit(False)
        )
        lines = with_current.withColumn(
            "in_both", col("in_both") & in_current_snapshot
        ).drop("current")
    return lines.withColumnRenamed("run_id", "source_run_id").drop(
        "requested_at", "last_in"
    )


def upsert_item_sales(store: Store, landed: Landed) -> None:
    """Upsert one report's current lines. The latest request supplies the entire row, and no lines are deleted.

    Only the report's own lines are written, regardless of the stored table's size. ``last_in`` tracks
    the latest snapshot of each report that contained the line.
    """
    (report,) = landed.catalog
    key_cols = list(ITEM_SALES.key)
    snapshot_order = struct(*SERIES_ORDER)
    line = struct(
        *(name for name in report.columns if name not in key_cols), *SERIES_ORDER
    )
    current_snapshots = checkpointed(landed.current_snapshots())
    lines = keyed_records(landed.pages_of(current_snapshots), landed.catalog).select(
        *key_cols,
        line.alias("line"),
        _last_seen_struct(
            lambda name: when(col("report") == name, snapshot_order)
        ).alias("last_in"),
    )
    if ITEM_SALES.name in store.table_names():
        stored = store.read(ITEM_SALES.name).select(
            *key_cols, line.alias("held"), col("last_in").alias("held_in")
        )
        stored_order, new_order = (
            struct(*(f"{side}.{name}" for name in SERIES_ORDER))
            for side in ("held", "line")
        )
        lines = lines.join(stored, key_cols, "left").withColumns(
            {
                "line": when(stored_order > new_order, col("held")).otherwise(
                    col("line")
                ),
                "last_in": _last_seen_struct(
                    lambda name: greatest(f"held_in.{name}", f"last_in.{name}")
                ),
            }
        )
    extracts_table = _current_extracts_table(report.name)
    merged = lines.select(*key_cols, "line.*", "last_in")
    with store.load(report.name) as load:
        load.write(
            {
                ITEM_SALES: merged,
                extracts_table: _current_extracts(
                    store, extracts_table, current_snapshots
                ),
            }
        )
    store.compact()


def _last_seen_struct(get_snapshot: Callable[[str], Column]) -> Column:
    return struct(*(get_snapshot(report).alias(report) for report in _ITEM_REPORTS))


def _current_extracts_table(report: str) -> Table:
    return replace(CURRENT_EXTRACTS, name=f"current_{report}")


def snapshot_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``changes``, a feed of inserts, updates and deletes for customers, sales orders and ledger lines.

    One row per snapshot and record id that differs from the previous snapshot. Updates list the changed fields.
    """
    with read_landed_with_fields(
        spark, data_dir, *_CHANGE_FEED_REPORTS
    ).typed() as typed:
        feed = changes.build_change_feed(
            typed.snapshots(), typed.identified_records(), typed.catalog
        )
        return publish_table(feed, "changes", out_dir)


def partner_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``history``, an SCD Type 2 table of each partner's name, login access and department, for access audits.

    One row per version, with ``valid_from`` and ``valid_to``. A deleted partner that reappears starts a new version.
    """
    with read_landed_responses(spark, data_dir, "partners").typed() as typed:
        versions = changes.build_partner_scd2(
            typed.snapshots(), typed.identified_records()
        )
        return publish_table(versions, "history", out_dir)


def partner_access_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current partners with login access per department, and the nonstandard flags that may distort that count.

    One row per tenant and department. A flag counts as ``doubtful`` unless it is the string "true" or "false".
    """
    landed = read_landed_responses(spark, data_dir, "partners")
    fields = [
        replace(f, name="flag", type="variant") if f.type == "flag" else f
        for f in PARTNER_FIELDS
    ]
    return (
        keyed_records(
            landed.current_pages(), landed.catalog.with_fields({"partners": fields})
        )
        .select("tenant_id", "departamento", Json("flag").string.alias("access"))
        .fillna("")
        .groupBy("tenant_id", "departamento")
        .agg(
            count("*").alias("partners"),
            count_if(col("access") == "true").alias("with_access"),
            count_if(~col("access").isin("true", "false")).alias("doubtful"),
        )
    )


def customer_top_parent(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Resolve each current customer's top-level parent, so that metrics can be rolled up the customer hierarchy.

    One row per customer, with its ``depth`` and whether its parent chain is rooted, dangling or cyclic.
    """
    customers = read_records(
        spark, data_dir, "customers", published_dir
    ).current_records()
    return resolve_root_ancestors(customers, "tenant_id", "customer_id", "parent_id")
