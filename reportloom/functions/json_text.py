"""Build JSON text from already serialized fragments.

``to_json`` would double-encode the fragments, and parsing and reserializing them is slow and sorts their keys.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    ifnull,
    length,
    lit,
    substring,
    to_json,
)


def member(key: str, value: Column) -> Column:
    """Return ``"key":value``, or SQL null if the value is SQL null."""
    return concat(lit(json.dumps(key, ensure_ascii=False) + ":"), value)


def strip_object_braces(json_object: Column) -> Column:
    """Remove the outer braces from a serialized JSON object."""
    return substring(json_object, 2, length(json_object) - 2)


def build_json_object(*members: Column) -> Column:
    """Build a JSON object from members or arrays of members, preserving order and skipping SQL nulls."""
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def build_json_array(*elements: Column) -> Column:
    """Build a JSON array from values or arrays of values, preserving order and skipping SQL nulls."""
    return concat(lit("["), concat_ws(",", *elements), lit("]"))


def to_json_string(text: Column) -> Column:
    """Quote and escape text as a JSON string."""
    return to_json(text.cast("variant"))


def coalesce_json_null(value: Column | str) -> Column:
    """Replace SQL null with JSON null."""
    return ifnull(value, lit("null"))
