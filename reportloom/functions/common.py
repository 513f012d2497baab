"""Helpers for building column expressions."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from datetime import datetime, timezone
from functools import lru_cache, wraps
from itertools import chain
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    create_map,
    lit,
    to_timestamp_ntz,
    try_element_at,
    when,
)

Built = TypeVar("Built")


def quoted(name: str) -> str:
    """Backtick-quote a column or field name so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from ``(condition, value)`` pairs. Unmatched rows are null unless ``otherwise`` is added."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null for an unknown key."""
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, avoiding the cast to double that ``/`` applies."""
    return call_function("div", dividend, lit(divisor))


def to_utc_ntz(timestamp: datetime | str) -> Column:
    """Convert a datetime or ISO string to a UTC TIMESTAMP_NTZ, as stored in the tables. Naive input is read as UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    naive_utc = (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )
    return to_timestamp_ntz(lit(naive_utc.isoformat()))


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the column expressions returned by ``build``, keyed by its arguments and the SparkContext.

    Each expression node requires a JVM call. For the large expressions used by every job and
    micro-batch, these calls add noticeable latency.
    """

    @lru_cache(maxsize=256)
    def cached_build(_: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
