"""Sales, funnel and backlog reporting.

When ``published_dir`` points to the output of a refresh, jobs read its typed records instead of decoding responses.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from reportloom.analytics import changes, sales, win_model
from reportloom.analytics.win_model import WinModel
from reportloom.operators.records import keyed_records, typed_records
from reportloom.plans.master_data import customer_top_parent
from reportloom.session import checkpointed
from reportloom.sinks.formats import Table
from reportloom.sinks.store import FULL, Store
from reportloom.sources.published import read_records
from reportloom.sources.tables import read_landed_with_fields

MODEL = Table("model")
CHANNELS = Table("channels")
SCORES = Table("scores")
EVALUATION = Table("evaluation")

_DOCUMENTS_REPORT = "region_sales_accumulated"
_LINES_REPORT = "region_item_sales_accumulated"


def region_sales_by_month(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Aggregate each tenant's current sales by region and month, with year-to-date totals.

    One row per tenant, region and month with a dated document. Duplicate documents are counted once.
    """
    return sales.aggregate_monthly_by_region(
        read_records(
            spark, data_dir, _DOCUMENTS_REPORT, published_dir
        ).current_records()
    )


def sales_by_customer_family(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Roll up each tenant's current sales from customers to their top-level parents."""
    documents = read_records(
        spark, data_dir, _DOCUMENTS_REPORT, published_dir
    ).current_records()
    return sales.aggregate_by_top_parent(
        documents, customer_top_parent(spark, data_dir, published_dir)
    )


def top_items_by_region(
    spark: SparkSession, data_dir: str, published_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Return the best-selling items per tenant and region in the current item extract.

    Up to ``count`` rows per group, ranked by amount net of returns. Ties are broken by item.
    """
    return sales.get_top_items(
        read_records(spark, data_dir, _LINES_REPORT, published_dir).current_records(),
        count,
    )


def order_backlog_aging(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Group each tenant's current sales orders into aging buckets by days past the delivery date.

    One row per tenant and bucket. Days overdue are calculated as of the report's request date.
    """
    return sales.aggregate_backlog_by_age(
        read_records(spark, data_dir, "sales_orders", published_dir).current_records()
    )


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the current document extract with the current line extract, for tenants that have both.

    One row per document number in either extract, classified as match, differs, no_lines or no_document.
    """
    landed = read_landed_with_fields(spark, data_dir, _DOCUMENTS_REPORT, _LINES_REPORT)
    extract_count = F.count("*").over(
        Window.partitionBy("tenant_id")
    )  # at most two rows per tenant
    paired_snapshots = (
        landed.current_snapshots()
        .withColumn("extracts", extract_count)
        .where("extracts = 2")
    )
    records = keyed_records(
        landed.pages_of(paired_snapshots),
        landed.catalog.with_only_fields("doc_no", "amount"),
    )
    return sales.reconcile(
        records.withColumn("is_document", col("report") == _DOCUMENTS_REPORT)
    )


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the orders in every sales-order snapshot to their customers as of the snapshot time.

    Customers come from the tenant's latest extract at that time. Orders with no matching customer are
    retained.
    """
    landed = read_landed_with_fields(spark, data_dir, "sales_orders", "customers")
    orders = landed.only("sales_orders")
    customers = landed.only("customers")
    extract_matches = checkpointed(sales.match_extracts_as_of(landed.snapshots()))
    customer_extracts = (
        extract_matches.where("extract IS NOT NULL").select("extract.*").distinct()
    )
    return sales.join_customers(
        typed_records(
            orders.counted().snapshot_pages(),
            orders.catalog.with_only_fields("customer_id"),
        ),
        extract_matches,
        keyed_records(customers.pages_of(customer_extracts), customers.catalog),
    )


def funnel_stage_moves(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Aggregate opportunity stage transitions between consecutive funnel snapshots.

    One row per tenant and pair of stages, including backward transitions.
    """
    with read_records(spark, data_dir, "sales_funnel", published_dir).typed() as funnel:
        return checkpointed(
            changes.aggregate_stage_transitions(
                funnel.snapshots(), funnel.identified_records()
            )
        )


def funnel_win_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    published_dir: str | None = None,
    test_from: str = "2026-01-01",
) -> DataFrame:
    """Train a win-probability model on closed opportunities, holding out those opened on or after ``test_from``.

    Writes the ``model`` and its ``channels``, the ``scores`` produced by the stored model, and their ``evaluation``.
    """
    records = read_records(
        spark, data_dir, "sales_funnel", published_dir
    ).snapshot_records()
    opportunities = checkpointed(
        win_model.label_opportunities(records, datetime.date.fromisoformat(test_from))
    )
    with Store(spark, out_dir).load(FULL) as load:
        model = WinModel.fit(opportunities.where("split = 'train'"))
        load.write({MODEL: model.regression, CHANNELS: model.channels})
        scored = WinModel(load.read(MODEL.name), load.read(CHANNELS.name)).score(
            opportunities
        )
        load.write({SCORES: scored, EVALUATION: win_model.evaluate(scored)})
    return load.read(SCORES.name).select(
        "tenant_id", "opportunity_id", "split", "won", "win_probability"
    )


def weighted_funnel(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Compute the expected value of open opportunities per tenant and stage, training on all closed opportunities."""
    funnel = read_records(spark, data_dir, "sales_funnel", published_dir)
    history = win_model.label_opportunities(
        funnel.snapshot_records(), test_from=datetime.date.max
    )
    model = WinModel.fit(checkpointed(history.where("won IS NOT NULL")))
    return sales.aggregate_weighted_by_stage(
        model.score(funnel.current_records().where(isnull(win_model.is_won())))
    )
