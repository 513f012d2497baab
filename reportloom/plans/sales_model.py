"""Publish current sales as a star schema for BI tools to import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, struct, to_json, when

from reportloom.functions.common import alias_columns
from reportloom.session import scratch_table
from reportloom.sinks.formats import Table
from reportloom.sinks.store import Store
from reportloom.sources.tables import read_landed_with_fields

FACTS = Table("sales")
# Columns per dimension. The surrogate key NAME_key is their hash, so it is never null and is stable across reruns.
DIMENSIONS = {
    "customer": (
        "tenant_id",
        "customer_id",
        "customer_name",
        "customer_region",
        "link_state",
    ),
    "item": ("tenant_id", "item"),
    "region": ("tenant_id", "sales_region"),
    "day": ("doc_date",),
}

_SOURCE_REPORTS = (
    "region_item_sales_accumulated",
    "region_sales_accumulated",
    "customers",
)


def publish_sales_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each tenant's current sales lines as the ``sales`` fact table with four dimensions; return them joined.

    Every fact references exactly one row of ``customer``, ``item``, ``region`` and ``day``: nulls and unknown
    customers also get rows. ``link_state`` is "linked", or indicates whether the document or customer is missing.
    """
    landed = read_landed_with_fields(spark, data_dir, *_SOURCE_REPORTS)
    output_cols = [
        "tenant_id",
        *landed.catalog[_SOURCE_REPORTS[0]].columns,
        *DIMENSIONS["customer"][1:],
    ]
    surrogate_keys = {
        f"{name}_key": md5(to_json(struct(*columns)))
        for name, columns in DIMENSIONS.items()
    }
    enriched = _join_customers(
        *(landed.only(report).current_records() for report in _SOURCE_REPORTS)
    )
    with scratch_table(enriched.select(output_cols)) as lines:
        tables = {
            FACTS: lines.select(
                "tenant_id",
                "line_ref",
                "doc_no",
                "quantity",
                "amount",
                *alias_columns(surrogate_keys),
            )
        }
        for name, columns in DIMENSIONS.items():
            tables[Table(name)] = (
                lines.select(*columns)
                .distinct()
                .withColumn(f"{name}_key", surrogate_keys[f"{name}_key"])
            )
        store = Store(spark, out_dir).publish(tables)
    facts = store.read(FACTS.name)
    for name in DIMENSIONS:
        facts = facts.join(store.read(name).drop("tenant_id"), f"{name}_key")
    return facts.select(output_cols)


def _join_customers(
    lines: DataFrame, documents: DataFrame, customers: DataFrame
) -> DataFrame:
    document_customers = documents.select(
        "tenant_id", "doc_no", "customer_id", lit(True).alias("has_document")
    )
    customer_cols = {
        "customer_name": col("name"),
        "customer_region": col("sales_region"),
        "is_listed": lit(True),
    }
    link_state = (
        when(col("is_listed"), "linked")
        .when(col("has_document"), "no_customer")
        .otherwise("no_document")
    )
    return (
        lines.join(document_customers, ["tenant_id", "doc_no"], "left")
        .join(
            customers.select("tenant_id", "customer_id", *alias_columns(customer_cols)),
            ["tenant_id", "customer_id"],
            "left",
        )
        .withColumn("link_state", link_state)
    )
