"""Rounding and aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, signum, when, zeroifnull

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding is a no-op.
_CENT_PRECISION_LIMIT = 2.0**46
# Multiplier for splitting a double into high and low parts of at most 26 bits each (Dekker, 1971).
_VELTKAMP_FACTOR = 2.0**27 + 1


def round_cents(amount: Column) -> Column:
    """Round the exact binary value of a double to 2 decimal places, with ties away from zero.

    Spreadsheet clients see 1.005, which is stored as 1.00499..., as 1.00. Spark's ``round`` uses the decimal
    representation and would return 1.01. This function splits the magnitude into high and low parts that
    multiply by 100 exactly, so the half-cent comparison is also exact. Never returns -0.0.
    """
    magnitude = F.abs(amount)
    scaled = magnitude * _VELTKAMP_FACTOR
    high = scaled - (scaled - magnitude)
    cents = floor(magnitude * 100)
    rounds_up = (high * 100 - cents - 0.5) + (magnitude - high) * 100 >= 0
    rounded = signum(amount) * (cents + rounds_up.cast("int")) / 100 + 0.0
    return when(magnitude < _CENT_PRECISION_LIMIT, rounded).otherwise(amount)


def to_decimal_amount(rounded_amount: Column) -> Column:
    """Cast an already rounded double to decimal for exact summation. Null and overflowing values become 0."""
    return zeroifnull(rounded_amount.try_cast(AMOUNT_TYPE))


def sum_amounts(amount: Column | str) -> Column:
    """Sum a decimal amount column, treating nulls as 0."""
    return zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)
