"""Redact PII from historical landed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reportloom.folders import HadoopFolder
from reportloom.operators.erasure import redact_responses
from reportloom.plans.master_data import CUSTOMERS, upsert_customers
from reportloom.session import new_scratch_path
from reportloom.sinks.store import Store
from reportloom.sources.scan import RESPONSES
from reportloom.sources.tables import read_landed_with_fields, read_table

# Source field labels for the customer's name and email address.
PII_FIELDS = ("Nombre", "Correo")


def erase_customer_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_dir: str | None = None,
) -> DataFrame:
    """Copy the landed responses with listed customers' names and emails redacted, and return the customers attempts.

    ``list_dir`` is a Parquet table of ``tenant_id`` and ``customer_id``. The list defaults to customers no longer in
    their tenant's current extract. Superseded, surplus and failed attempts are also redacted, and run outcomes are
    unchanged. The input is not modified: delete it once the redacted copy has replaced it.
    """
    store = Store(spark, out_dir)
    master_store = Store(spark, new_scratch_path(spark, "master"))
    # The customer master contains the PII being redacted, so delete it afterwards.
    with HadoopFolder(spark, master_store.root).temporary():
        if list_dir:
            customers = spark.read.parquet(list_dir)
        else:
            upsert_customers(
                master_store, read_landed_with_fields(spark, data_dir, "customers")
            )
            customers = master_store.read(CUSTOMERS.name).where("NOT is_active")
        publish_redacted_responses(customers, data_dir, store)
    redacted = store.read(RESPONSES.name, col("report") == "customers")
    return redacted.select(
        "response_id", "run_id", "tenant_id", "action", "erased", "body"
    )


def publish_redacted_responses(
    customers: DataFrame, data_dir: str, store: Store
) -> None:
    """Publish the deduplicated attempts of all reports as ``responses``, with the given customers' PII redacted."""
    keys_to_redact = customers.select(
        "tenant_id", col("customer_id").cast("string").alias("record_id")
    )
    report = read_landed_with_fields(store.spark, data_dir, "customers").catalog[
        "customers"
    ]
    responses = read_table(store.spark, data_dir, "responses")
    store.publish(
        {RESPONSES: redact_responses(responses, keys_to_redact, report, PII_FIELDS)}
    )
