"""Conversions from JSON values to typed columns. Invalid values become null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import ifnull, lit, regexp_extract, regexp_substr, when

from reportloom.functions.json_values import Json
from reportloom.functions.money import AMOUNT_TYPE

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Variant types of booleans and integers. Integers wider than 64 bits are stored as high-precision decimals.
_BOOLEAN_OR_INTEGER_PATTERN = r"\A(BOOLEAN|BIGINT|DECIMAL\((19|[23][0-9]),0\))\z"


def as_string(value: Json) -> Column:
    """Return strings unchanged, and booleans and integers as JSON text so numeric ids are preserved."""
    return ifnull(
        value.string,
        when(value.type_name.rlike(_BOOLEAN_OR_INTEGER_PATTERN), value.text),
    )


def as_string_or_blank(value: Json) -> Column:
    """Like :func:`as_string`, but return an empty string for falsy values."""
    return ifnull(value.string, when(value.is_truthy, as_string(value)).otherwise(""))


def as_flag(value: Json) -> Column:
    """Return true only for the string ``"true"``. The result is never null."""
    return value.string.eqNullSafe("true")


def as_decimal(value: Json) -> Column:
    """Cast a number or plain decimal string to a decimal, rounding half away from zero to cents."""
    numeric_text = when(value.is_number, value.text).otherwise(
        regexp_substr(value.string, lit(_DECIMAL_PATTERN))
    )
    return numeric_text.try_cast(AMOUNT_TYPE)


def as_amount_or_zero(value: Json) -> Column:
    """Return a number as a double, or 0 for a falsy value. Numeric strings are not converted."""
    return ifnull(value.number, when(~value.is_truthy, 0.0))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null unless it is a valid calendar date."""
    return regexp_extract(text, _DATE_PATTERN, 0).try_cast("date")


def as_date(value: Json) -> Column:
    """Convert a JSON string to a date if it is a valid date in strict yyyy-MM-dd format."""
    return parse_iso_date(value.string)


FIELD_TYPES: dict[str, Callable[[Json], Column]] = {
    "string": as_string,
    "string_or_blank": as_string_or_blank,
    "flag": as_flag,
    "decimal": as_decimal,
    "date": as_date,
    "variant": lambda value: value.variant,
}
