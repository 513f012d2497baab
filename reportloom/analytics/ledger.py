"""Accounting checks and balance calculations over typed ledger lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, trunc

from reportloom.functions.money import TOTAL_TYPE, sum_amounts


def compute_trial_balance(lines: DataFrame) -> DataFrame:
    """Sum dated ledger lines by tenant, account and month, with a running closing balance."""
    account_window = Window.partitionBy("tenant_id", "account").orderBy("month_start")
    return (
        lines.where(isnotnull("posted_on"))
        .fillna({"account": ""})
        .groupBy(
            "tenant_id", "account", trunc("posted_on", "month").alias("month_start")
        )
        .agg(*_debit_credit_aggregates())
        .withColumn(
            "closing_balance",
            F.sum(col("debit") - col("credit")).over(account_window).cast(TOTAL_TYPE),
        )
    )


def find_unbalanced_entries(lines: DataFrame) -> DataFrame:
    """Find the journal entries in each run whose debits and credits differ, with no tolerance."""
    return (
        lines.fillna({"entry_no": ""})
        .groupBy("run_id", "entry_no", "tenant_id")
        .agg(*_debit_credit_aggregates())
        .withColumn("difference", (col("debit") - col("credit")).cast(TOTAL_TYPE))
        .where("difference <> 0")
    )


def _debit_credit_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        sum_amounts("debit").alias("debit"),
        sum_amounts("credit").alias("credit"),
    ]
