"""Sales reporting over typed records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    to_date,
    trunc,
    when,
    year,
    zeroifnull,
)

from reportloom.functions.common import first_match
from reportloom.functions.money import TOTAL_TYPE, sum_amounts
from reportloom.operators.ordering import previous_value

# Inclusive upper bound of each aging bucket, in days past the delivery date.
AGING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def aggregate_monthly_by_region(documents: DataFrame) -> DataFrame:
    """Sum dated documents by tenant, region and month, with a calendar year-to-date total."""
    ytd_window = Window.partitionBy(
        "tenant_id", "sales_region", year("month_start")
    ).orderBy("month_start")
    return (
        documents.where(isnotnull("doc_date"))
        .fillna({"sales_region": ""})
        .groupBy(
            "tenant_id", "sales_region", trunc("doc_date", "month").alias("month_start")
        )
        .agg(count("*").alias("documents"), sum_amounts("amount").alias("amount"))
        .withColumn("year_to_date", F.sum("amount").over(ytd_window).cast(TOTAL_TYPE))
    )


def get_top_items(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` items by amount for each tenant and region, breaking ties by item."""
    rank_window = Window.partitionBy("tenant_id", "sales_region").orderBy(
        desc("amount"), "item"
    )
    return (
        lines.where(col("item") != "")
        .fillna({"sales_region": ""})
        .groupBy("tenant_id", "sales_region", "item")
        .agg(
            sum_amounts("quantity").alias("quantity"),
            sum_amounts("amount").alias("amount"),
        )
        .withColumn("item_rank", row_number().over(rank_window))
        .where(col("item_rank") <= top_n)
        .select("tenant_id", "sales_region", "item_rank", "item", "quantity", "amount")
    )


def aggregate_backlog_by_age(orders: DataFrame) -> DataFrame:
    """Count orders and sum open amounts by tenant and aging bucket, as of the report's request date."""
    days_overdue = datediff(to_date("requested_at"), "due_date")
    aging_bucket = first_match(
        (days_overdue <= max_days, bucket) for bucket, max_days in AGING_BUCKETS.items()
    )
    return (
        orders.withColumn(
            "age_band",
            aging_bucket.when(isnull("due_date"), "undated").otherwise("over_90"),
        )
        .groupBy("tenant_id", "age_band")
        .agg(
            count("*").alias("order_count"),
            sum_amounts("open_amount").alias("open_amount"),
        )
    )


def reconcile(records: DataFrame) -> DataFrame:
    """Compare each document's amount with the sum of its lines. ``is_document`` distinguishes the two row types.

    A single aggregation replaces an outer join and partially aggregates a large document's lines before the shuffle.
    """
    is_document = col("is_document")
    amount = zeroifnull("amount")
    match_status = (
        when(isnull("line_amount"), "no_lines")
        .when(isnull("doc_amount"), "no_document")
        .when(col("doc_amount") == col("line_amount"), "match")
        .otherwise("differs")
    )
    return (
        records.where(col("doc_no") != "")
        .groupBy("tenant_id", "doc_no")
        .agg(
            F.max(when(is_document, amount)).alias("doc_amount"),
            count_if(~is_document).alias("line_count"),
            F.sum(when(~is_document, amount)).alias("line_amount"),
        )
        .withColumn("verdict", match_status)
    )


def match_extracts_as_of(snapshots: DataFrame) -> DataFrame:
    """As-of join each sales-order snapshot to its tenant's latest customers snapshot, returned as ``extract``.

    ``snapshots`` holds the runs of both reports. They are matched in one ordered pass; customers sort first on ties.
    """
    is_order_run = col("report") != "customers"
    timeline = snapshots.select(
        "tenant_id",
        "requested_at",
        "run_id",
        is_order_run.alias("is_order_run"),
        when(~is_order_run, struct("run_id", "stop_page")).alias("offered"),
    )
    matched = previous_value(
        timeline,
        ["tenant_id"],
        ["requested_at", "is_order_run", "run_id"],
        "offered",
        "extract",
    )
    return matched.where("is_order_run").select("run_id", "extract")


def join_customers(
    orders: DataFrame, extracts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Left join each order to its customer in the run's extract. Adaptive execution handles skewed customer keys."""
    order_columns = ("run_id", "pos", "order_no", "customer_id")
    run_lookup = extracts.select(
        "run_id", col("extract.run_id").alias("customers_run_id")
    )
    customer_details = customers.select(
        col("run_id").alias("customers_run_id"),
        "customer_id",
        lit(True).alias("matched"),
        col("name").alias("customer_name"),
        "sales_region",
        "credit_limit",
    )
    # Force sort-merge joins: Spark estimates the records' size from the compressed responses and might broadcast them.
    return (
        orders.select(*order_columns)
        .join(run_lookup.hint("merge"), "run_id")
        .join(
            customer_details.hint("merge"), ["customers_run_id", "customer_id"], "left"
        )
        .fillna({"matched": False})
        .select(
            *order_columns,
            "customers_run_id",
            "matched",
            "customer_name",
            "sales_region",
            "credit_limit"
        )
    )


def aggregate_by_top_parent(
    documents: DataFrame, customer_hierarchy: DataFrame
) -> DataFrame:
    """Sum documents by their customer's top-level parent. Customers in a cycle and "unknown" ones have no ``top_id``.

    Documents are pre-aggregated by customer, so each side of the join has one row per key.
    """
    return (
        documents.groupBy("tenant_id", "customer_id")
        .agg(count("*").alias("documents"), F.sum("amount").alias("amount"))
        .join(customer_hierarchy, ["tenant_id", "customer_id"], "left")
        .fillna({"link_state": "unknown"})
        .groupBy("tenant_id", "top_id", "link_state")
        .agg(
            count("customer_id").alias("customers"),
            F.sum("documents").alias("documents"),
            sum_amounts("amount").alias("amount"),
        )
    )


def aggregate_weighted_by_stage(scored: DataFrame) -> DataFrame:
    """Compute the face value, expected wins and expected amount of scored opportunities by tenant and stage."""
    return (
        scored.fillna({"stage": ""})
        .groupBy("tenant_id", "stage")
        .agg(
            count("*").alias("opportunities"),
            sum_amounts("amount").alias("face_amount"),
            F.round(F.sum("win_probability"), 4).alias("expected_wins"),
            sum_amounts(col("amount") * col("win_probability")).alias(
                "expected_amount"
            ),
        )
    )
