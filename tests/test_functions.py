"""Tests for column expression helpers: rounding, strict JSON parsing, JSON value types and field types."""

import datetime
import json
import math
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from reportloom.functions.common import column
from reportloom.functions.field_types import FIELD_TYPES
from reportloom.functions.json_text import (
    build_json_array,
    member,
    strip_object_braces,
    build_json_object,
)
from reportloom.functions.money import round_cents
from reportloom.operators.envelope import DOCUMENT, decode_responses
from tests.brute_force import values
from tests.odd_sample import (
    MALFORMED_BODIES,
    FALSY,
    EDGE_CASE_TEXTS,
    EDGE_CASE_VALUES,
    TRUTHY,
)

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)


def evaluate_on_documents(spark, bodies, expression):
    decoded_df = decode_responses(
        spark.createDataFrame(pa.table({"body": pa.array(bodies, pa.string())}))
    )
    return [row[0] for row in decoded_df.select(expression).collect()]


def round_with_spark(spark, amounts):
    df = spark.createDataFrame(pa.table({"amount": pa.array(amounts, pa.float64())}))
    return df.select(round_cents(df.amount)).toArrow().column(0).to_pylist()


def test_rounding_uses_exact_binary_value(spark):
    cases = {
        1.005: 1.0,
        1.255: 1.25,
        2.675: 2.67,
        8.345: 8.35,
        0.125: 0.13,
        -0.125: -0.13,
        1234567.891: 1234567.89,
    }
    assert round_with_spark(spark, list(cases)) == list(cases.values())


def test_rounding_preserves_special_values_and_normalizes_negative_zero(spark):
    result = round_with_spark(
        spark, [-0.001, -0.0, math.inf, -math.inf, math.nan, None, 1.7e308]
    )
    assert repr(result) == repr(
        [0.0, 0.0, math.inf, -math.inf, math.nan, None, 1.7e308]
    )


def test_rounding_matches_exact_arithmetic_near_ties(spark):
    rng = random.Random(1)
    ties = [
        (2 * rng.randrange(2**bits) + 1) / 200
        for bits in range(1, 60)
        for _ in range(1000)
    ]
    eighths = [rng.randrange(2**bits) / 8 for bits in range(1, 56) for _ in range(300)]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties + eighths
        for direction in (0, tie, math.inf)
    ]
    amounts = [*near_ties, *(-amount for amount in near_ties), 5e-324]
    assert round_with_spark(spark, amounts) == [
        values.round_amount(amount) for amount in amounts
    ]


def test_malformed_json_is_invalid(spark):
    assert not any(evaluate_on_documents(spark, MALFORMED_BODIES, "valid"))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(json_values, st.text(' ,]}["x1', max_size=3), st.integers(0, 3)),
        min_size=20,
        max_size=40,
    )
)
def test_json_validation_matches_strict_parser(spark, cases):
    bodies = [
        json.dumps(value)[: -trim_length or None] + suffix
        for value, suffix, trim_length in cases
    ]
    expected = [
        None if (doc := values.parse_json(body)) is values.INVALID else values.kind(doc)
        for body in bodies
    ]
    assert (
        evaluate_on_documents(spark, bodies, when(col("valid"), col("doc_kind")))
        == expected
    )


def test_duplicate_json_key_uses_last_value(spark):
    assert evaluate_on_documents(
        spark, ['{"a":1,"a":2}'], DOCUMENT["a"].cast("int")
    ) == [2]


def test_truthiness(spark):
    assert evaluate_on_documents(spark, FALSY + TRUTHY, DOCUMENT.is_truthy) == [
        False
    ] * len(FALSY) + [True] * len(TRUTHY)
    assert evaluate_on_documents(spark, ["{}", "[1]"], DOCUMENT["data"].is_truthy) == [
        False,
        False,
    ]


def test_whole_number_requires_integral_number_in_range(spark):
    cases = {
        "2": 2,
        "2.0": 2,
        "2e1": 20,
        "-0.0": 0,
        "2.5": None,
        "25e-1": None,
        '"2"': None,
        "true": None,
        "3e9": None,
    }
    assert evaluate_on_documents(
        spark, list(cases), DOCUMENT.whole_number("int")
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("field_type", "cases"),
    [
        (
            "string",
            {
                '"007"': "007",
                "7": "7",
                "false": "false",
                "7.0": None,
                "7e0": None,
                "[7]": None,
                "null": None,
            },
        ),
        (
            "string_or_blank",
            {'"a"': "a", "0": "", "false": "", "null": "", "5": "5", "5.5": None},
        ),
        (
            "flag",
            {
                '"true"': True,
                "true": False,
                '"TRUE"': False,
                '"T"': False,
                "null": False,
            },
        ),
        (
            "decimal",
            {
                "1.005": Decimal("1.01"),
                '"-2.675"': Decimal("-2.68"),
                '""': None,
                "true": None,
                "1e16": None,
            },
        ),
        (
            "date",
            {
                '"2024-02-29"': datetime.date(2024, 2, 29),
                '"2026-02-29"': None,
                '"2026-2-3"': None,
                "2026": None,
            },
        ),
    ],
)
def test_field_types(spark, field_type, cases):
    assert evaluate_on_documents(
        spark, list(cases), FIELD_TYPES[field_type](DOCUMENT)
    ) == list(cases.values())


@pytest.mark.parametrize("field_type", ["string", "flag", "decimal", "date"])
def test_field_types_match_brute_force(spark, field_type):
    bodies = [
        *EDGE_CASE_VALUES,
        '"' + "9" * 60 + '"',
        '"0.' + "0" * 60 + '1"',
        '"' + "0" * 60 + '1.5"',
        str(-(2**63) - 1),
    ]
    expected = [values.typed(values.parse_json(body), field_type) for body in bodies]
    assert (
        evaluate_on_documents(spark, bodies, FIELD_TYPES[field_type](DOCUMENT))
        == expected
    )


def test_preserves_special_characters_in_column_names_and_json_keys(spark):
    names = [
        *EDGE_CASE_TEXTS,
        "it's",
        "a`b. c",
        "\\'",
        "\\u0041",
        "${spark.app.name}",
        "%_\\%",
    ]
    df = spark.createDataFrame([names], names)
    assert list(df.select(*map(column, names)).first()) == names
    json_object = build_json_object(*(member(name, lit("1")) for name in names))
    assert list(json.loads(df.select(json_object).first()[0])) == names


def test_json_text_preserves_order_and_omits_sql_nulls(spark):
    null_string = lit(None).cast("string")
    json_array = build_json_array(lit(["1", "null"]), null_string)
    members = (
        member("z", json_array),
        member("gone", null_string),
        strip_object_braces(lit('{"a":{}}')),
    )
    assert (
        spark.range(1).select(build_json_object(*members)).first()[0]
        == '{"z":[1,null],"a":{}}'
    )
