import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reportloom.llm import jobs, jobs_sql
from reportloom.llm.fill_in_middle import (
    InfillingConfig,
    Sha256Collector,
    fill_in_middle,
    restore,
    round_trip,
)
from tests.compare import assert_rows, query_duckdb
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

SENTINEL_EDGE_CASES = [
    "<P>",
    "a<S>b",
    "<M",
    "<<<<",
    "P><S",
    "<p> <P <",
    ">",
    "\U0001f600",
    "@[`{AZaz",
    "é" * 50,
]


def brute_force(doc_id, text, *_):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if h4 % 100 < 20 else "psm"
    prompt = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        f"{prompt}<M>{middle}",
        text,
    )


def digested(row):
    return *row[:5], *(sha256(text.encode()).hexdigest() for text in row[5:])


@pytest.mark.parametrize("units_per_piece", [3, 4096])
def test_edge_cases_match_reference_for_any_chunk_size(spark, units_per_piece):
    rows = edge_case_rows() + list(enumerate(SENTINEL_EDGE_CASES * 8, 100))
    documents_df = make_documents_df(
        spark, rows, clashing=(*CONFLICTING_COLUMNS, "n", "form", "output")
    )
    config = InfillingConfig(units_per_piece=units_per_piece)
    expected = [brute_force(*row) for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert to_sorted_tuples(
        round_trip(documents_df, config).collect()
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        round_trip(documents_df, config, Sha256Collector).collect()
    ) == to_sorted_tuples(map(digested, expected))

    outputs_df = fill_in_middle(documents_df, config)
    assert to_sorted_tuples(outputs_df.collect()) == to_sorted_tuples(
        row[:6] for row in expected
    )
    restored_df = restore(outputs_df.select("doc_id", "form", "output"))
    assert to_sorted_tuples(restored_df.collect()) == to_sorted_tuples(
        (row[0], row[6]) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        round_trip(make_documents_df(spark, [])).collect()
        == restore(fill_in_middle(make_documents_df(spark, []))).collect()
        == []
    )


def test_restore_handles_null_truncated_and_unknown_form_outputs(spark):
    rows = [
        (1, None, "psm"),
        (2, "<P>a<S>c", "psm"),
        (3, "<S>c<P>a<M>b", None),
        (None, "<S>c<P>a<M>b", "spm"),
    ]
    restored_df = restore(
        spark.createDataFrame(rows, "doc_id long, output string, form string")
    )
    assert to_sorted_tuples(restored_df.collect()) == to_sorted_tuples(
        [(1, ""), (2, "ac"), (3, "<S>c<P>a<M>b"), (None, "abc")]
    )


@given(st.text("<>PSM| a", max_size=30), st.integers(0, 50), st.integers(1, 7))
def test_finds_sentinels_across_chunk_boundaries(text, doc_id, chunk_size):
    config = InfillingConfig(marks=("<|P|>", "<M>", "S|"))
    (_, (_, _, form, *_)), *chunks = sorted(config.cut(0, 0, doc_id, text))
    output = "".join(chunk for _, chunk in chunks)
    parts = config.parts_of(
        form,
        (
            output[offset : offset + chunk_size]
            for offset in range(0, len(output), chunk_size)
        ),
    )
    assert (
        "".join(chunk for _, chunk in sorted(parts, key=lambda part: part[0])) == text
    )


def test_rejects_self_overlapping_sentinel():
    with pytest.raises(ValueError):
        InfillingConfig(marks=("|P|", "<M>", "<S>"))


def test_distributes_duplicates_across_partitions_with_single_shuffle(spark):
    result_df = round_trip(
        make_documents_df(spark, [(1, generate_text(1, 20))] * 400, partitions=8)
    )
    assert max(result_df.rdd.glom().map(len).collect()) < 400
    assert result_df.rdd.toDebugString().count(b"ShuffledRDD") == 1


def test_job_matches_reference_and_duckdb(spark, data_dir, supplied_rows):
    expected = [digested(brute_force(*row)) for row in supplied_rows]
    assert_rows(
        jobs.infilling_round_trip(spark, data_dir),
        expected,
        query_duckdb(jobs_sql.INFILLING_ROUND_TRIP, data_dir),
    )
    assert Counter(row[2] for row in expected)["psm"] == pytest.approx(
        0.72 * len(expected), rel=0.1
    )
