"""Type checks and accessors for JSON values stored in variant columns.

Spark's variant casts are lenient: ``"2"`` becomes a number and ``0`` becomes false. Report rules
depend on the original upstream value, so these expressions check its JSON type first.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    ifnull,
    isnotnull,
    lit,
    map_keys,
    schema_of_variant,
    substring_index,
    to_json,
    try_variant_get,
    when,
)

from reportloom.functions.common import lookup, quoted

# All falsy JSON values, as serialized by Spark.
_FALSY_JSON = ("null", "false", "0", "0.0", "-0.0", '""')
# Maps variant type names to JSON scalar kinds. All other scalar types are numbers.
_SCALAR_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "": "missing",
}
_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")


def members_type(keys: Iterable[str]) -> str:
    """Return a DDL struct type that extracts the given object members in one pass, matching keys exactly."""
    return "struct<" + ", ".join(f"{quoted(key)}: variant" for key in keys) + ">"


@dataclass(frozen=True, eq=False)
class Json:
    """Accessor for the value at ``path`` in the variant column ``root``.

    Extracting a variant copies it. Access by path allows size and type checks on a large array
    without a copy; only scalars are extracted.
    """

    root: Column | str
    path: str = "$"

    def __getitem__(self, key: str) -> Json:
        """Access a member whose key needs no escaping. Members of non-objects are treated as missing."""
        return Json(self.root, f"{self.path}.{key}")

    def cast(self, sql_type: str) -> Column:
        """Apply Spark's lenient variant cast, returning null if it fails."""
        return try_variant_get(self.root, self.path, sql_type)

    @property
    def variant(self) -> Column:
        """The value as a standalone variant, or SQL null if it is missing."""
        return (
            self.root
            if self.path == "$" and isinstance(self.root, Column)
            else self.cast("variant")
        )

    @property
    def text(self) -> Column:
        """The value serialized as JSON, or SQL null if it is missing."""
        return to_json(self.variant)

    @property
    def type_name(self) -> Column:
        """The value's Spark type name, such as BIGINT or DECIMAL(3,2)."""
        return schema_of_variant(self.variant)

    @property
    def string(self) -> Column:
        """The content of a JSON string, otherwise null. Only strings can be cast to binary."""
        return self.cast("binary").cast("string")

    @property
    def number(self) -> Column:
        """A JSON number as a double, otherwise null. Only a number's JSON text can be cast to double."""
        return self.text.try_cast("double")

    @property
    def length(self) -> Column:
        """The array length, or null for non-arrays."""
        return array_size(self.cast("array<struct<>>"))

    @property
    def key_count(self) -> Column:
        """The number of distinct keys, or null for non-objects."""
        return array_size(map_keys(self.cast("map<string, struct<>>")))

    @property
    def is_object(self) -> Column:
        return isnotnull(self.cast("struct<>"))

    @property
    def is_array(self) -> Column:
        return isnotnull(self.cast("array<struct<>>"))

    @property
    def is_number(self) -> Column:
        return substring_index(self.type_name, "(", 1).isin(*_NUMBER_TYPES)

    @property
    def is_false(self) -> Column:
        """True only for the boolean ``false``, not for 0, ``"false"``, null or a missing value."""
        return self.text.eqNullSafe("false")

    @property
    def is_blank(self) -> Column:
        """True for a missing value, null and the empty string."""
        return ifnull(self.cast("string"), lit("")) == ""

    @property
    def is_truthy(self) -> Column:
        """False for a missing value, null, false, zero and the empty string; true otherwise."""
        return (
            self.is_object
            | self.is_array
            | ~ifnull(self.text, lit("null")).isin(*_FALSY_JSON)
        )

    @property
    def kind(self) -> Column:
        """The JSON type: object, array, string, number, boolean, null or missing."""
        scalar_kind = ifnull(
            lookup(_SCALAR_KINDS, ifnull(self.type_name, lit(""))), lit("number")
        )
        return (
            when(self.is_object, "object")
            .when(self.is_array, "array")
            .otherwise(scalar_kind)
        )

    def whole_number(self, sql_type: str) -> Column:
        """Cast an integral JSON number to ``sql_type``, returning null on overflow or for any other value."""
        is_integral_double = (self.type_name == "DOUBLE") & (
            self.cast("double") % 1 == 0
        )
        return when(is_integral_double, self.cast(sql_type)).otherwise(
            self.text.try_cast(sql_type)
        )
