"""Column cleanup for spreadsheet clients. Each step accepts plain or variant columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, ifnull, isnan, isnull, lit, nullif, when
from pyspark.sql.types import VariantType

from reportloom.catalog import DEFAULT_SUBSIDIARY, Catalog
from reportloom.functions.common import built_once, column
from reportloom.functions.field_types import (
    as_amount_or_zero,
    as_flag,
    as_string_or_blank,
)
from reportloom.functions.json_values import Json
from reportloom.functions.money import round_cents


def requested_subsidiary() -> Column:
    """Return the request's subsidiary, falling back to the default when it is null or empty."""
    return ifnull(nullif("subsidiary", lit("")), lit(DEFAULT_SUBSIDIARY))


def matches_subsidiary(subsidiary: str | None) -> Column:
    """Check whether :func:`requested_subsidiary` equals ``subsidiary``, in a form that allows predicate pushdown."""
    raw = col("subsidiary")
    target = subsidiary or DEFAULT_SUBSIDIARY
    return (
        raw.isNull() | raw.isin("", target)
        if target == DEFAULT_SUBSIDIARY
        else raw == target
    )


def with_scope(runs: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``scope``: the run's effective subsidiary, or "" if its report has no subsidiary parameter."""
    takes_subsidiary = catalog.report_is(lambda report: report.takes_subsidiary)
    return runs.withColumn(
        "scope", when(takes_subsidiary, requested_subsidiary()).otherwise("")
    )


def filter_subsidiary(
    rows: DataFrame, subsidiary: str | None = None, name: str = "subsidiary"
) -> DataFrame:
    """Filter to one subsidiary by exact string match. None and "" select the default; "0" is a valid subsidiary."""
    return rows.where(column(name) == (subsidiary or DEFAULT_SUBSIDIARY))


def project_rename(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns in mapping order, dropping the rest."""
    return rows.select(*(column(old).alias(new) for old, new in names.items()))


def flags_from_text(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert strings to booleans: true for exactly "true", false for anything else, including null."""
    return _transform_columns(
        rows, names, lambda text: text.eqNullSafe("true"), as_flag
    )


def fill_blank_text(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace nulls and falsy JSON values with the empty string."""
    return _transform_columns(
        rows, names, lambda text: ifnull(text, lit("")), as_string_or_blank
    )


def fill_zero_amounts(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace nulls, NaNs and falsy JSON values with 0."""
    return _transform_columns(
        rows,
        names,
        lambda x: when(isnull(x) | isnan(x), 0).otherwise(x),
        as_amount_or_zero,
    )


def round_amounts(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Round double columns to cents based on their exact binary value; see :func:`round_cents`."""
    return rows.withColumns({name: _round_column(name) for name in names})


@built_once
def _round_column(name: str) -> Column:
    return round_cents(column(name))


def _transform_columns(
    rows: DataFrame,
    names: Sequence[str],
    plain_fn: Callable[[Column], Column],
    variant_fn: Callable[[Json], Column],
) -> DataFrame:
    def transform_column(name: str) -> Column:
        is_variant = isinstance(rows.schema[name].dataType, VariantType)
        return variant_fn(Json(column(name))) if is_variant else plain_fn(column(name))

    return rows.withColumns({name: transform_column(name) for name in names})
