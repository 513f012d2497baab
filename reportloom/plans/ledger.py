"""Balances and checks on the general ledger feed."""

from pyspark.sql import DataFrame, SparkSession

from reportloom.analytics import ledger
from reportloom.operators.records import typed_records
from reportloom.sources.tables import read_landed_with_fields


def ledger_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly trial balance with running account balances from each tenant's current snapshot.

    One row per tenant, account and month with a dated line. Balances start at 0 and do not reset at year end.
    """
    return ledger.compute_trial_balance(
        read_landed_with_fields(spark, data_dir, "general_ledger").current_records()
    )


def ledger_unbalanced_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbalanced entries in every snapshot. These indicate duplicate, missing or unparseable lines.

    One row per run and entry whose debits and credits differ, even by one cent.
    """
    landed = read_landed_with_fields(spark, data_dir, "general_ledger")
    return ledger.find_unbalanced_entries(
        typed_records(landed.counted().snapshot_pages(), landed.catalog)
    )
