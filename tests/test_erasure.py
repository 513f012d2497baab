"""Tests for customer PII erasure. All names and addresses are synthetic."""

import json

from reportloom import Store
from reportloom.operators.envelope import MAX_DEPTH
from reportloom.plans.privacy import erase_customer_details
from reportloom.sources.tables import read_landed_responses
from tests.brute_force import analysis
from tests.brute_force.model import Tables
from tests.compare import assert_rows, collect_sorted_rows
from tests.samples import COLUMNS, page

ANA = {
    "ID interno": "7",
    "Nombre": "Ana",
    "Correo": "ana@example.invalid",
    "Región": "Sur",
}
EVA = {"ID interno": "8", "Nombre": "Eva"}


def erased(spark, sample, data_dir, customer_keys):
    spark.createDataFrame(
        customer_keys, "tenant_id long, customer_id string"
    ).write.parquet(f"{data_dir}/list")
    return erase_customer_details(
        spark, sample.save(data_dir), f"{data_dir}/out", f"{data_dir}/list"
    )


def test_erases_listed_customers_from_all_response_types(spark, sample, tmp_path):
    run = sample.run(
        "customers",
        page([ANA, EVA, None, [1], ANA | {"ID interno": 7}], True),
        page(ANA),
        page([ANA]),
    )
    sample.reply(run, json.dumps(page([ANA]), indent=2, ensure_ascii=False), status=500)
    sample.responses.append(sample.reply(run, json.dumps(page([ANA]))[:-1]))
    sample.reply(
        run,
        f' {{"data": [{json.dumps(ANA)}], "data": [{json.dumps(ANA)[:-1]}, "Nombre": "Ana"}}]}}',
    )
    for body in (None, "", "null", page([EVA]), page("7")):
        sample.reply(run, body)
    sample.run("customers", page([ANA]), "{", tenant_id=2)
    customer_keys = [(1, "7"), (1, "7"), (1, None), (None, "7")]
    result = erased(spark, sample, tmp_path, customer_keys)
    assert_rows(result, analysis.erase_customer_details(Tables(tmp_path), {(1, "7")}))
    assert collect_sorted_rows(result.where("body ILIKE '%ana%'"), "tenant_id") == [
        (2,)
    ]


def test_rewritten_body_preserves_other_values_verbatim(spark, sample, tmp_path):
    values = [
        "1e400",
        "1.0",
        "-0",
        "9" * 5000,
        '"\\ud800"',
        "[" * (MAX_DEPTH - 3) + "]" * (MAX_DEPTH - 3),
    ]
    other_fields = ",".join(f'"k{i}":{value}' for i, value in enumerate(values))
    sample.run(
        "customers",
        f'{{"data":[{{"ID interno":7,"Nombre":"Ana",{other_fields}}}],{other_fields}}}',
    )
    expected = f'{{"data":[{{"ID interno":7,{other_fields}}}],{other_fields}}}'
    assert collect_sorted_rows(erased(spark, sample, tmp_path, [(1, "7")]), "body") == [
        (expected,)
    ]


def test_output_contains_each_attempt_once_and_preserves_run_outcomes(
    spark, odd, tmp_path
):
    changed_df = erase_customer_details(
        spark, odd.folder, tmp_path / "responses"
    ).where("action != 'kept'")
    bodies = dict(collect_sorted_rows(changed_df, "response_id", "body"))
    expected = [
        vars(attempt) | {"body": bodies.get(attempt.response_id, attempt.body)}
        for attempt in odd.attempts
    ]
    redacted_df = (
        Store(spark, tmp_path / "responses")
        .read("responses")
        .select(*COLUMNS["responses"])
    )
    assert_rows(
        redacted_df, [[row[name] for name in COLUMNS["responses"]] for row in expected]
    )
    outcomes_df = (
        read_landed_responses(spark, tmp_path)
        .runs()
        .select("run_id", "code", "record_count")
    )
    assert_rows(
        outcomes_df,
        [(run.run_id, run.code, len(run.records)) for run in odd.answered()],
    )
    assert bodies
