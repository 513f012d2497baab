"""Example-based tests for envelope unwrapping, pagination, matrix reports and column cleaning."""

import json
import math
import time

import pytest
from pyspark.sql.functions import year

from reportloom import Catalog, Field, Handling, Landed, Report
from reportloom.operators import columns, envelope, matrix, paging
from reportloom.operators.faults import collect_errors
from reportloom.operators.records import typed_records
from reportloom.plans.exports import flatten_payloads, write_json, write_replies
from reportloom.sources.tables import read_landed_responses, read_table
from tests.compare import assert_rows, collect_sorted_rows
from tests.samples import page


@pytest.mark.parametrize(
    ("unwrap", "payloads"),
    [
        (
            envelope.unwrap_or_self,
            ["[1]", "[]", "0", '{"data":null}', "[1]", None, None],
        ),
        (
            envelope.unwrap_truthy,
            ["[1]", "[]", '{"data":0}', '{"data":null}', "[1]", None, None],
        ),
        (envelope.unwrap_data, ["[1]", "[]", "0", "null", None, None, None]),
        (
            envelope.wrap_single_row,
            ["[[1]]", "[[]]", "[0]", "[null]", "[null]", None, None],
        ),
    ],
)
def test_envelope_unwrapping(spark, unwrap, payloads):
    bodies = [
        '{"data":[1]}',
        '{"data":[]}',
        '{"data":0}',
        '{"data":null}',
        "[1]",
        "null",
        "{",
    ]
    decoded_df = envelope.decode_responses(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    assert [
        row.payload for row in unwrap(decoded_df).select("payload").collect()
    ] == payloads


def test_envelope_passthrough_deduplicates_keys(spark):
    body_df = spark.createDataFrame(
        [('{"success": true, "success": false}',)], "body string"
    )
    assert (
        envelope.unwrap_or_self(envelope.decode_responses(body_df)).first().payload
        == '{"success":false}'
    )


def test_decode_responses_accepts_variant_body(spark):
    parsed_df = spark.sql("""SELECT parse_json('{"data": [1]}') AS body""")
    assert (
        envelope.unwrap_data(envelope.decode_responses(parsed_df)).first().payload
        == "[1]"
    )


def test_pagination_stop_conditions(spark, sample, tmp_path):
    cases = [
        ([page([1], True), page([1, 2], True), page([])], (3, None, 3)),
        ([{"data": [1], "totalChunks": 5}], (1, None, 1)),
        ([page([1], "false"), page([2], 0)], (2, None, 2)),
        ([page([1]), "<html>"], (1, None, 1)),
        ([page([1], success="false")], (1, None, 1)),
        ([page([1], True), {"success": False}, page([3])], (2, "upstream", 0)),
        ([page([1], True)], (2, "missing_page", 0)),
        ([page([1], True), "null"], (2, "bad_shape", 0)),
        ([page([1], True)] * 199 + [page([1])], (200, None, 200)),
        ([page([1], True)] * 200 + [page([1])], (200, "page_cap", 0)),
    ]
    expected = {
        sample.run("customers", *bodies)["run_id"]: outcome for bodies, outcome in cases
    }
    runs = read_landed_responses(spark, sample.save(tmp_path)).runs().collect()
    assert {
        run.run_id: (run.stop_page, run.code, run.record_count) for run in runs
    } == expected


def test_latest_attempt_is_used_even_if_it_failed(spark, sample, tmp_path):
    sample.reply(sample.run("partners", {"data": []}), "denied", status=401)
    recovered_run = sample.run("partners")
    sample.reply(recovered_run, None, after=5, status=None, transport_error="reset")
    sample.reply(recovered_run, {"data": [{}]}, after=5)
    runs_df = read_landed_responses(spark, sample.save(tmp_path), "partners").runs()
    assert collect_sorted_rows(runs_df, "run_id", "code", "detail") == [
        (1, "http", "denied"),
        (2, None, None),
    ]


def test_bodies_exceeding_default_parser_limits_are_parsed_as_strict_json(spark):
    values = [f'"{"x" * 21_000_000}"', "9" * 1100, "[" * 1999 + "]" * 1999]
    valid_bodies = [f'{{"extra":{value},"data":[1]}}' for value in values]
    # Synthetic malformed responses.
    long_body = valid_bodies[1]
    malformed_bodies = [
        long_body + " x",
        long_body + "]}",
        long_body[:-1],
        long_body.replace("[1]", "NaN"),
        long_body.replace('"', "'"),
    ]
    decoded_df = envelope.decode_responses(
        spark.createDataFrame(
            [(body,) for body in valid_bodies + malformed_bodies], "body string"
        )
    )
    actual = envelope.unwrap_data(decoded_df).select("valid", "payload").collect()
    assert actual == [(True, "[1]")] * len(valid_bodies) + [(False, None)] * len(
        malformed_bodies
    )


def test_parse_error_reports_exceeded_limit(spark, sample, tmp_path):
    for body in (
        f'{{"{"k" * 50_001}":1}}',
        "[" * 2001 + "]" * 2001,
        f'["{"[" * 60_000}"',
        f'{{"{"k" * 50_000}":1}}',
    ):
        sample.run("general_ledger", body)
    assert collect_sorted_rows(
        collect_errors(read_landed_responses(spark, sample.save(tmp_path)).runs()),
        "run_id",
        "error",
    ) == [
        (1, "Page 1: the reply exceeds the limit of 50,000 characters in a key"),
        (2, "Page 1: the reply exceeds the limit of 2,000 levels of nesting"),
        (3, "Page 1: the reply is not valid JSON"),
    ]


def test_catalog_page_cap_is_enforced(spark, sample, tmp_path):
    sample.run("customers", page([1], True), page([2], True), page([3]))
    runs_df = read_landed_responses(spark, sample.save(tmp_path, page_cap=2)).runs()
    assert collect_sorted_rows(runs_df, "stop_page", "code") == [(2, "page_cap")]


def test_write_replies_propagates_truthy_partner_errors_and_covers_every_request(
    spark, sample, tmp_path
):
    errors = [{"code": "X1"}, 7, 'a "quoted" reason', "", 0]
    for error in errors:
        sample.run("partners", {"success": False, "error": error})
    sample.run("partners")
    sample.run("customers")
    replies = collect_sorted_rows(
        write_replies(spark, sample.save(tmp_path)), "run_id", "status", "body"
    )
    upstream_error = "Page 1: upstream reported a failure"
    no_response_error = "Page 1: no response has landed"
    expected = [
        {"success": False, "error": error}
        for error in (*errors[:3], upstream_error, upstream_error, no_response_error)
    ]
    assert [json.loads(body) for _, _, body in replies] == [
        *expected,
        {"error": no_response_error},
    ]
    assert {status for _, status, _ in replies} == {500}


def test_payloads_are_flattened_to_any_depth(spark, sample, tmp_path):
    sample.run(
        "general_ledger", {"a/b": {"~": [[[[[[[{"": "12.5"}, [], None]]]]]]]}, "n": 1.5}
    )
    sample.run("purchase_orders", {})
    sample.run("sales_orders", {})
    nested_path = "/a~1b/~0/0/0/0/0/0/0"
    assert collect_sorted_rows(
        flatten_payloads(spark, sample.save(tmp_path)),
        "path",
        "kind",
        "text_value",
        "number_value",
    ) == [
        ("/0", "null", None, None),
        (f"{nested_path}/0/", "string", "12.5", None),
        (f"{nested_path}/1", "array", None, None),
        (f"{nested_path}/2", "null", None, None),
        ("/n", "number", None, 1.5),
    ]


def test_leaf_values_are_consistent_across_supported_depths(spark, sample, tmp_path):
    depths = [1, 4, 5, 6, 7, 100, envelope.MAX_DEPTH - 1]
    leaves = {
        "1e400": ("", "number", None, math.inf, None),
        "9" * 5000: ("", "number", None, math.inf, None),
        "-0": ("", "number", None, 0.0, None),
        '"Infinity"': ("", "string", "Infinity", None, None),
        r'{"~\ud800": 1, "~\ud800": "\ud800é"}': ("/~0?", "string", "?é", None, None),
        "true": ("", "boolean", None, None, True),
        "{}": ("", "object", None, None, None),
    }
    for depth in depths:
        sample.run(
            "general_ledger", "[" * depth + ",".join(leaves) + "]" * depth, run_id=depth
        )
    sample.run("sales_orders", '{"other": ' + "[" * 9 + "]" * 9 + "}", run_id=0)
    expected = [
        (depth, f"{'/0' * (depth - 1)}/{position}{key}", "general_ledger", *leaf)
        for depth in depths
        for position, (key, *leaf) in enumerate(leaves.values())
    ]
    start_time = time.monotonic()
    assert_rows(flatten_payloads(spark, sample.save(tmp_path)), expected)
    assert time.monotonic() - start_time < 60


def test_write_json_preserves_payload_at_max_depth(spark, sample, tmp_path):
    nested_json = "[" * (envelope.MAX_DEPTH - 1) + "]" * (envelope.MAX_DEPTH - 1)
    sample.run("sales_orders", f'{{"data": {nested_json}}}')
    assert collect_sorted_rows(write_json(spark, sample.save(tmp_path)), "payload") == [
        (nested_json,)
    ]


def test_write_replies_propagates_paginated_run_errors_of_any_type(
    spark, sample, tmp_path
):
    errors_by_suffix = {
        ": 42": 42,
        ": 0": 0,
        ': {"code":7}': {"code": 7},
        ": locked": "locked",
        "": None,
    }
    for error in errors_by_suffix.values():
        sample.run("customers", page([], True), {"success": False, "error": error})
    replies = [
        json.loads(body)
        for _, body in collect_sorted_rows(
            write_replies(spark, sample.save(tmp_path)), "run_id", "body"
        )
    ]
    assert replies == [
        {"error": f"Page 2: upstream reported a failure{suffix}"}
        for suffix in errors_by_suffix
    ]


def test_supports_custom_report_definitions(spark, sample, tmp_path):
    sample.run(
        "stock", page([{"SKU": "A", "sku": 1}], True), page([{"a`b.c": "2026-01-05"}])
    )
    sample.run("stock", page([], True), page([], True), page([]))
    fields = (
        Field("SKU", "code"),
        Field("sku", "serial no"),
        Field("a`b.c", "seen", "date"),
    )
    catalog = Catalog((Report("stock", Handling.PAGED, max_pages=2, fields=fields),))
    landed = Landed(read_table(spark, sample.save(tmp_path), "responses"), catalog)
    records_df = typed_records(landed.good_pages(), catalog)
    expected = [(1, "A", "1", None), (2, None, None, 2026)]
    assert (
        collect_sorted_rows(records_df, "page_no", "code", "serial no", year("seen"))
        == expected
    )
    assert collect_sorted_rows(landed.runs(), "run_id", "code") == [
        (1, None),
        (2, "page_cap"),
    ]
    assert collect_sorted_rows(paging.run_summary(landed.runs()), "filesGenerated") == [
        (2,)
    ]


def test_rejects_invalid_field_definitions():
    with pytest.raises(ValueError, match="money"):
        Field("Importe", "amount", "money")
    with pytest.raises(ValueError, match="taken"):
        Field("Posición", "Pos")
    with pytest.raises(ValueError, match="twice"):
        Report(
            "stock",
            Handling.PAGED,
            fields=(Field("SKU", "code"), Field("SKU", "again")),
        )


def test_duplicate_week_keeps_first_position_and_last_amounts(spark, sample, tmp_path):
    periods = [
        {"2026-01-12": {"accountsReceivable": 9, "salesOrders": 9, "totalInflow": 18}},
        {
            "2026-01-05": {
                "accountsReceivable": 1.005,
                "salesOrders": None,
                "totalInflow": 50,
            },
            "2025-12-29": None,
        },
        {"2026-01-12": {"accountsReceivable": 2.675, "salesOrders": 0.125}},
    ]
    sample.run("cash_inflow", {"data": {"periods": periods}})
    weekly_df = matrix.weekly_amounts(
        read_landed_responses(spark, sample.save(tmp_path), "cash_inflow").good_pages()
    )
    assert collect_sorted_rows(
        weekly_df, "week_pos", "week_start", *matrix.AMOUNTS
    ) == [
        (1, "2026-01-12", 2.67, 0.13, 0.0),
        (2, "2026-01-05", 1.0, 0.0, 50.0),
    ]


def test_single_malformed_period_fails_run(spark, sample, tmp_path):
    for period in (
        {},
        None,
        "w",
        {"w": None},
        {"w": {"salesOrders": "12.5"}},
        {"z": None, "a": {}},
    ):
        sample.run("cash_inflow", {"periods": [{"fine": {}}, period]})
    assert (
        collect_sorted_rows(
            read_landed_responses(spark, sample.save(tmp_path), "cash_inflow").runs(),
            "code",
        )
        == [("bad_shape",)] * 6
    )


def test_week_column_names_are_unique():
    column_names = matrix.week_columns(
        ["2026-03-02", "2026/03/02", "W1", "w1", "2026-03-02"]
    )
    assert list(column_names.values()) == [
        "week_2026_03_02",
        "week_2026_03_02__2",
        "week_w1",
        "week_w1__2",
    ]


def test_exceeding_pivot_max_values_raises_instead_of_truncating(
    spark, odd, with_settings
):
    with_settings({"spark.sql.pivotMaxValues": "3"})
    with pytest.raises(ValueError, match="more than 3"):
        matrix.discover_weeks(
            matrix.weekly_amounts(
                read_landed_responses(spark, odd.folder, "cash_inflow").good_pages()
            )
        )


def test_column_cleaning_respects_variant_value_type(spark):
    cases = {
        '"true"': (True, "true", None),
        "true": (False, "true", None),
        "0": (False, "", 0.0),
        "7": (False, "7", 7.0),
    }
    cleaned_df = (
        spark.createDataFrame([(text,) for text in cases], "json string")
        .selectExpr(
            *(f"parse_json(json) AS {name}" for name in ("flag", "text", "amount"))
        )
        .transform(columns.flags_from_text, ["flag"])
        .transform(columns.fill_blank_text, ["text"])
        .transform(columns.fill_zero_amounts, ["amount"])
    )
    assert cleaned_df.collect() == list(cases.values())
