"""Flatten nested JSON payloads into rows of paths and leaf values."""

import json
import sys
from collections.abc import Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    inline,
    inline_outer,
    isnotnull,
    lit,
    make_valid_utf8,
    map_entries,
    replace,
    struct,
    transform,
    udf,
    when,
)

from reportloom.functions.json_values import Json
from reportloom.operators.envelope import (
    DATA,
    DOCUMENT,
    MAX_DEPTH,
    is_within_depth,
    parse_large_json,
)

# Each nesting level adds a step to the query plan. No standard report exceeds this depth.
MAX_NODE_DEPTH = 6

_NODES_TYPE = "array<struct<path: string, value: string>>"


def payload_nodes(takes_data: Column) -> Column:
    """Split a response's ``data`` or whole document into variants at most ``MAX_NODE_DEPTH`` deep, each with a ``path``.

    Most payloads yield one node; a missing payload yields none. Spark copies variants recursively, which costs
    their size at every level and overflows the stack on the deepest responses. Deeper bodies are therefore split into
    leaves first. Each leaf's raw JSON goes through the same parser, so it is parsed identically at any depth.
    """
    # Pickle this module by value so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    extract_leaves = udf(
        lambda body, takes_data: body and list(_iter_raw_leaves(body, takes_data)),
        _NODES_TYPE,
        useArrow=True,
    )
    raw_leaves = extract_leaves(
        when(
            col("valid") & ~is_within_depth("body", MAX_NODE_DEPTH),
            make_valid_utf8("body"),
        ),
        takes_data,
    )
    root_node = _node(
        lit(""), when(takes_data, DATA.variant).otherwise(DOCUMENT.variant)
    )
    return coalesce(
        transform(
            raw_leaves,
            lambda leaf: _node(leaf["path"], parse_large_json(leaf["value"])),
        ),
        F.filter(array(root_node), lambda node: isnotnull(node["value"])),
    )


def flatten(payloads: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``nodes`` into one row per scalar, empty array and empty object, in one pass without a shuffle.

    ``path`` is a JSON Pointer (RFC 6901) with one segment per level. ``kind`` indicates which of ``text_value``,
    ``number_value`` and ``flag_value`` is set.
    """
    nodes = payloads.select(*keep_cols, inline_outer("nodes"))
    children = col("children")
    for _ in range(MAX_NODE_DEPTH):
        next_level = when(array_size(children) > 0, children).otherwise(
            array(struct("path", "value"))
        )
        nodes = nodes.withColumn("children", _children()).select(
            *keep_cols, inline(next_level)
        )

    value, kind = Json(col("value")), col("kind")
    leaves = nodes.dropna(subset="path").withColumn("kind", value.kind)
    return leaves.select(
        *keep_cols,
        "path",
        kind,
        value.string.alias("text_value"),
        when(kind == "number", value.cast("double")).alias("number_value"),
        when(kind == "boolean", value.cast("boolean")).alias("flag_value"),
    )


def _node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _children() -> Column:
    """Return the object members or array elements of a row's ``value``, or null for a scalar."""

    def build_member_node(entry: Column) -> Column:
        escaped_key = replace(
            replace(entry["key"], lit("~"), lit("~0")), lit("/"), lit("~1")
        )
        return _node(concat_ws("/", "path", escaped_key), entry["value"])

    def build_element_node(value: Column, index: Column) -> Column:
        return _node(concat_ws("/", "path", index.cast("string")), value)

    members, elements = (
        Json(col("value")).cast(sql_type)
        for sql_type in ("map<string, variant>", "array<variant>")
    )
    return coalesce(
        transform(map_entries(members), build_member_node),
        transform(elements, build_element_node),
    )


def _iter_raw_leaves(body: str, takes_data: bool) -> Iterator[tuple[str, str]]:
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * MAX_DEPTH))
    # Parse numbers as bytes to preserve their original formatting and distinguish them from strings.
    document = json.loads(body, parse_int=str.encode, parse_float=str.encode)
    if takes_data and not (isinstance(document, dict) and "data" in document):
        return
    stack = [("", document["data"] if takes_data else document)]
    while stack:
        path, value = stack.pop()
        if value and isinstance(value, dict | list):
            children = value.items() if isinstance(value, dict) else enumerate(value)
            stack += (
                (f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}", child)
                for key, child in children
            )
        else:
            yield path.encode(errors="replace").decode(), (
                value.decode() if type(value) is bytes else json.dumps(value)
            )
