"""Prepare the flat ``order_lines`` extract for spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from reportloom.catalog import CHUNK_SIZE
from reportloom.operators import columns, ordering
from reportloom.sources.tables import read_table

SPREADSHEET_NAMES = {
    "line_id": "line_id",
    "doc_no": "docNo",
    "sales_region": "salesRegion",
    "memo": "memo",
    "billed": "isBilled",
    "quantity": "quantity",
    "amount": "amount",
}


def clean_columns(
    spark: SparkSession, data_dir: str, subsidiary: str | None = None
) -> DataFrame:
    """Apply all cleaning steps to one subsidiary's order lines in a single pass without a shuffle.

    Renames columns for spreadsheets, converts the billed flag to a boolean, fills nulls and rounds amounts.
    """
    return (
        filter_subsidiary(spark, data_dir, subsidiary)
        .transform(columns.project_rename, SPREADSHEET_NAMES)
        .transform(columns.flags_from_text, ["isBilled"])
        .transform(columns.fill_blank_text, ["salesRegion", "memo"])
        .transform(columns.fill_zero_amounts, ["quantity", "amount"])
        .transform(columns.round_amounts, ["amount"])
    )


def assign_chunks(
    spark: SparkSession, data_dir: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Number order lines by date, document number and id, and assign each a chunk and a position within it.

    Returns one row per line. Row numbers are global and gapless regardless of storage layout; nulls sort last.
    """
    order = [asc_nulls_last("doc_date"), asc_nulls_last("doc_no"), "line_id"]
    lines = _read_order_lines(spark, data_dir).select("doc_date", "doc_no", "line_id")
    return ordering.assign_chunks(lines, order, chunk_size).select(
        "line_id", "row_no", "chunk", "pos"
    )


def filter_subsidiary(
    spark: SparkSession, data_dir: str, subsidiary: str | None = None
) -> DataFrame:
    """Return one subsidiary's order lines, unchanged."""
    return columns.filter_subsidiary(_read_order_lines(spark, data_dir), subsidiary)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the order line columns used in spreadsheets."""
    return columns.project_rename(_read_order_lines(spark, data_dir), SPREADSHEET_NAMES)


def flags_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order line's billed flag to a boolean."""
    return columns.flags_from_text(
        _read_order_lines(spark, data_dir).select("line_id", "billed"), ["billed"]
    )


def fill_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's descriptive text columns, with nulls replaced by blanks."""
    text_cols = ["sales_region", "item", "memo"]
    return columns.fill_blank_text(
        _read_order_lines(spark, data_dir).select("line_id", *text_cols), text_cols
    )


def fill_zero_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's quantity and amount, with nulls replaced by zero."""
    numeric_cols = ["quantity", "amount"]
    return columns.fill_zero_amounts(
        _read_order_lines(spark, data_dir).select("line_id", *numeric_cols),
        numeric_cols,
    )


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each order line's amount to cents."""
    return columns.round_amounts(
        _read_order_lines(spark, data_dir).select("line_id", "amount"), ["amount"]
    )


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")
