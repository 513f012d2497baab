"""Redact fields of selected records from landed responses without changing any run's outcome.

Records are located by joining on their typed IDs, which does not shuffle response bodies. Only matching responses
are rewritten, by slicing the raw JSON: reserializing parsed values would reformat numbers and change how they are typed.
"""

import json
import re
import sys
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    posexplode_outer,
    when,
    zeroifnull,
)

from reportloom.catalog import Catalog, Report
from reportloom.functions.field_types import FIELD_TYPES
from reportloom.functions.json_values import Json, members_type
from reportloom.operators.envelope import MAX_DEPTH, decode_responses
from reportloom.operators.ordering import last_per_group
from reportloom.operators.records import record_array

# The whitespace and delimiters that can appear between keys and values in valid JSON.
_SEPARATORS = re.compile(r"[\s,:]*")


def redact_responses(
    responses: DataFrame, targets: DataFrame, report: Report, labels: Collection[str]
) -> DataFrame:
    """Return one row per attempt, removing the ``labels`` fields from a paged report's records that match ``targets``.

    ``targets`` has a ``tenant_id`` and a ``record_id`` per row and can be any size. ``erased`` counts an attempt's
    matching records, even if the attempt failed or was superseded. ``action`` is "rewritten" if there are any,
    "blanked" if the body belongs to a targeted tenant but is invalid JSON and cannot be searched, and otherwise "kept".
    """
    attempts = last_per_group(responses, ["response_id"], ["fetched_at"])
    to_redact = _find_attempts_to_redact(
        responses.where(col("report") == report.name), targets, report
    )
    erased_count = zeroifnull(array_size("positions")).cast("bigint")
    action = (
        when(erased_count > 0, "rewritten")
        .when(col("is_broken"), "blanked")
        .otherwise("kept")
    )
    redacted_body = _redact_body(
        when(erased_count > 0, make_valid_utf8("body")), labels
    )
    body = coalesce(redacted_body, when(col("is_broken"), ""), "body")
    redacted = attempts.join(to_redact, "response_id", "left").withColumn("body", body)
    return redacted.select(
        *responses.columns, action.alias("action"), erased_count.alias("erased")
    )


def remove_record_fields(
    document: str, positions: Collection[int], labels: Collection[str]
) -> str:
    """Remove the ``labels`` fields from the records at ``positions`` in a valid document's ``data``.

    If the document or a redacted record has duplicate keys, only the last value of each is kept.
    """

    def redact_record(record: str) -> str:
        return _serialize_object(
            {
                key: value
                for key, value in _parse_members(record).items()
                if key not in labels
            }
        )

    members = _parse_members(document)
    if members["data"].startswith("{"):
        return _serialize_object(members | {"data": redact_record(members["data"])})
    records = (
        redact_record(record) if i in positions else record
        for i, record in enumerate(_iter_child_json(members["data"]))
    )
    return _serialize_object(members | {"data": f"[{','.join(records)}]"})


def _find_attempts_to_redact(
    responses: DataFrame, targets: DataFrame, report: Report
) -> DataFrame:
    """Return each attempt to redact, with the ``positions`` of matching records and ``is_broken`` for invalid JSON."""
    id_field = report.record_id
    join_keys = ["tenant_id", "record_id"]
    is_malformed = (~col("valid") & (col("body") != "")).alias("is_broken")
    records = posexplode_outer(
        record_array(Catalog((report,)), members_type([id_field.label]))
    )
    exploded = decode_responses(responses).select(
        "response_id", "tenant_id", is_malformed, records.alias("pos", "record")
    )
    keyed = exploded.withColumn(
        "record_id", FIELD_TYPES[id_field.type](Json(col("record")[id_field.label]))
    )
    flagged = keyed.join(
        targets.select(*join_keys, lit(True).alias("is_listed")).distinct(),
        join_keys,
        "left",
    )
    return (
        flagged.where("is_listed OR is_broken")
        .groupBy("response_id", "tenant_id", "is_broken")
        .agg(collect_set("pos").alias("positions"))
        .join(targets.select("tenant_id").distinct(), "tenant_id", "left_semi")
        .drop("tenant_id")
    )


def _redact_body(body: Column, labels: Collection[str]) -> Column:
    # Pickle this module by value so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @arrow_udf("string")
    def rewrite(bodies: pa.Array, positions: pa.Array) -> pa.Array:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * MAX_DEPTH))
        pairs = zip(bodies.to_pylist(), positions.to_pylist())
        return pa.array(
            (
                text and remove_record_fields(text, set(indices), labels)
                for text, indices in pairs
            ),
            pa.string(),
        )

    return rewrite(body, "positions")


def _iter_child_json(container: str) -> Iterator[str]:
    """Yield the raw JSON of each top-level key and value in an array or object."""
    decode = json.JSONDecoder(parse_int=float).raw_decode
    end = 1
    while container[start := _SEPARATORS.match(container, end).end()] not in "]}":
        _, end = decode(container, start)
        yield container[start:end]


def _parse_members(json_object: str) -> dict[str, str]:
    fragments = _iter_child_json(json_object.lstrip())
    return {json.loads(key): value for key, value in zip(fragments, fragments)}


def _serialize_object(members: dict[str, str]) -> str:
    return (
        "{"
        + ",".join(f"{json.dumps(key)}:{value}" for key, value in members.items())
        + "}"
    )
