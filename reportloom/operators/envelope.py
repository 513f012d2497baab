"""Parse response bodies as JSON and extract the payload from the envelope."""

from collections.abc import Callable
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnotnull,
    json_object_keys,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import VariantType

from reportloom.catalog import Handling
from reportloom.functions.common import built_once
from reportloom.functions.json_text import build_json_array, coalesce_json_null
from reportloom.functions.json_values import Json

DOCUMENT = Json("parsed", "$[0]")
DATA = DOCUMENT["data"]
# The columns needed to extract records from a decoded response.
DECODED_COLUMNS = ("parsed", "doc_kind", "data_kind", "data_truthy")

# Hard parser limits. The parser is recursive, so deeper nesting could overflow its stack.
MAX_DEPTH = 2_000
MAX_KEY_CHARACTERS = 50_000
MAX_DOCUMENT_BYTES = 128 * 2**20

# By default, Spark's JSON readers are limited to 1,000 levels, 1,000 digits and 20 million characters.
_LOWEST_DEFAULT_LIMIT = 1_000
# Even skipping a value uses memory per nesting level. Bodies deeper than this are simply reported as invalid JSON.
_MAX_DETECTABLE_DEPTH = 1_000_000
LARGE_JSON_OPTIONS = {
    "maxNestingDepth": str(MAX_DEPTH + 2),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` (a JSON string or a variant) as a single strict JSON value.

    Adds ``valid``, ``doc_kind``, ``data_kind``, ``data_truthy`` and ``parsed``, which is accessed
    through ``DOCUMENT``. Duplicate keys keep their last value, which requires a session config that is set here.

    Spark's parser ignores trailing text after the first value, so the body is wrapped as
    ``[body, hash of body]``: the hash is the second element only if the body was exactly one value. A rejected
    body that is long enough to have hit one of the parser's default limits is parsed again without them.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if isinstance(responses.schema["body"].dataType, VariantType):
        responses = responses.withColumn("body", to_json("body"))
    return (
        responses.withColumn("parsed", _parse_wrapped_document())
        .withColumn(
            "parsed",
            when(
                Json("parsed", "$[1]").cast("bigint") == xxhash64("body"), col("parsed")
            ),
        )
        .withColumns(_document_metadata())
    )


def parse_large_json(json_text: Column | str) -> Column:
    """Parse JSON into a variant without the default limits. Spark only allows overriding them for struct fields."""
    return from_json(
        concat(lit('{"value":'), json_text, lit("}")),
        "value variant",
        LARGE_JSON_OPTIONS | _STRICT_JSON_OPTIONS,
    )["value"]


def is_within_depth(json_text: Column | str, max_depth: int) -> Column:
    """Check whether valid JSON is nested at most ``max_depth`` levels deep, without materializing it."""
    probe = concat(lit('{"skipped":'), json_text, lit(',"reached":true}'))
    return isnotnull(
        from_json(
            probe,
            "reached boolean",
            LARGE_JSON_OPTIONS | {"maxNestingDepth": str(max_depth + 1)},
        )["reached"]
    )


@built_once
def exceeded_limit() -> Column:
    """Describe the parser limit that a rejected ``body`` exceeds, if any. Such a body may still be valid JSON."""
    without_escapes = regexp_replace("body", r"\\.", "_")
    is_too_deep = is_within_depth("body", _MAX_DETECTABLE_DEPTH) & ~is_within_depth(
        "body", MAX_DEPTH
    )
    size = octet_length("body")
    long_key_pattern = rf'"[^"]{{{MAX_KEY_CHARACTERS + 1},}}+"\s*:'
    return (
        when(size <= MAX_DEPTH, None)
        .when(size > MAX_DOCUMENT_BYTES, f"{MAX_DOCUMENT_BYTES:,} bytes")
        .when(
            without_escapes.rlike(long_key_pattern),
            f"{MAX_KEY_CHARACTERS:,} characters in a key",
        )
        .when(is_too_deep, f"{MAX_DEPTH:,} levels of nesting")
    )


def check_success(decoded: DataFrame) -> DataFrame:
    """Add ``declined`` (true if ``success`` is the boolean false) and ``upstream_error`` (the error message, if any)."""
    return decoded.withColumns(
        {
            "declined": DOCUMENT["success"].is_false,
            "upstream_error": nullif(DOCUMENT["error"].string, lit("")),
        }
    )


class UnwrapRule(Enum):
    """Payload extraction rules. Each value is the SQL condition for selecting ``data`` over the whole document."""

    DATA_ONLY = "true"
    DATA_OR_SELF = "data_kind NOT IN ('missing', 'null')"
    TRUTHY_DATA_OR_SELF = "data_truthy"
    WHOLE_DOCUMENT = "false"

    @property
    def takes_data(self) -> Column:
        return expr(self.value)

    def read(self, extract: Callable[[Json], Column]) -> Column:
        """Apply ``extract`` to the payload that this rule selects from each decoded row."""
        if self is UnwrapRule.DATA_ONLY:
            return extract(DATA)
        if self is UnwrapRule.WHOLE_DOCUMENT:
            return extract(DOCUMENT)
        return when(self.takes_data, extract(DATA)).otherwise(extract(DOCUMENT))

    @property
    def kind(self) -> Column:
        return self.read(
            lambda value: col("data_kind" if value is DATA else "doc_kind")
        )

    @property
    def text(self) -> Column:
        """The payload as single-line JSON, or SQL null if it is missing."""
        return self.read(
            lambda value: _data_text() if value is DATA else _document_text()
        )


# Handlings not listed here default to DATA_ONLY.
_UNWRAP_RULES = {
    Handling.DATA_OR_SELF: UnwrapRule.DATA_OR_SELF,
    Handling.MATRIX: UnwrapRule.TRUTHY_DATA_OR_SELF,
    Handling.UNCHANGED: UnwrapRule.WHOLE_DOCUMENT,
}


def read_payload(handling: Handling, extract: Callable[[Json], Column]) -> Column:
    """Apply ``extract`` to the JSON value that holds the records for this handling."""
    rule = _UNWRAP_RULES.get(handling, UnwrapRule.DATA_ONLY)
    if handling is Handling.MATRIX:
        return rule.read(lambda payload: extract(payload["periods"]))
    return rule.read(extract)


def payload_text(handling: Handling) -> Column:
    """Return the untyped pass-through JSON for this handling. A missing payload is serialized as null."""
    text = coalesce_json_null(_UNWRAP_RULES.get(handling, UnwrapRule.DATA_ONLY).text)
    return build_json_array(text) if handling is Handling.SINGLE_ROW else text


def raw_member_json(json_object: Column | str, key: str) -> Column:
    """Return the JSON text of an array or object member, preserving the upstream key order."""
    return from_json(json_object, f"{key} string", LARGE_JSON_OPTIONS)[key]


def unwrap_or_self(decoded: DataFrame) -> DataFrame:
    """Add ``payload`` from ``data``, falling back to the whole document if ``data`` is null or missing."""
    return _with_payload(
        decoded, UnwrapRule.DATA_OR_SELF.kind, UnwrapRule.DATA_OR_SELF.text
    )


def unwrap_truthy(decoded: DataFrame) -> DataFrame:
    """Add ``payload`` from ``data``, falling back to the whole document if ``data`` is falsy."""
    return _with_payload(
        decoded,
        UnwrapRule.TRUTHY_DATA_OR_SELF.kind,
        UnwrapRule.TRUTHY_DATA_OR_SELF.text,
    )


def unwrap_data(decoded: DataFrame) -> DataFrame:
    """Add ``payload`` from ``data`` with no fallback, giving SQL null if ``data`` is missing."""
    return _with_payload(decoded, UnwrapRule.DATA_ONLY.kind, UnwrapRule.DATA_ONLY.text)


def wrap_single_row(decoded: DataFrame) -> DataFrame:
    """Add ``payload`` as a single-element array containing ``data``, without flattening it."""
    return _with_payload(decoded, lit("array"), payload_text(Handling.SINGLE_ROW))


def if_unwrappable(value: Column) -> Column:
    """Return ``value``, or null if the document is invalid or JSON null and so has no payload."""
    return when(col("valid") & (col("doc_kind") != "null"), value)


def _with_payload(decoded: DataFrame, kind: Column, text: Column) -> DataFrame:
    return decoded.withColumns(
        {"payload_kind": if_unwrappable(kind), "payload": if_unwrappable(text)}
    )


@built_once
def _parse_wrapped_document() -> Column:
    wrapped = concat(lit("["), "body", lit(","), xxhash64("body"), lit("]"))
    may_exceed_limits = octet_length("body") > _LOWEST_DEFAULT_LIMIT
    return coalesce(
        try_parse_json(wrapped), when(may_exceed_limits, parse_large_json(wrapped))
    )


@built_once
def _document_metadata() -> dict[str, Column]:
    return {
        "valid": isnotnull("parsed"),
        "doc_kind": DOCUMENT.kind,
        "data_kind": DATA.kind,
        "data_truthy": DATA.is_truthy,
    }


@built_once
def _document_text() -> Column:
    """Return the raw document on one line, or reserialize it if the envelope has duplicate keys.

    Replacing line breaks is safe because valid JSON only allows them as whitespace between tokens.
    """
    has_duplicate_keys = array_size(json_object_keys("body")) > DOCUMENT.key_count
    single_line_body = replace(
        replace("body", lit("\n"), lit(" ")), lit("\r"), lit(" ")
    )
    return when(has_duplicate_keys, DOCUMENT.text).otherwise(single_line_body)


@built_once
def _data_text() -> Column:
    """Return ``data`` as JSON. Copying a large member's tokens is several times faster than serializing a variant."""
    return coalesce(
        when(col("data_kind").isin("object", "array"), raw_member_json("body", "data")),
        DATA.text,
    )
