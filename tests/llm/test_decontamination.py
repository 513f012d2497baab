import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from reportloom.llm import jobs, jobs_sql
from reportloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    compute_fingerprints,
)
from tests.compare import assert_rows, query_duckdb
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, window=10):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[tuple(words[start : start + window])].add(
                None if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, text, *_ in rows:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for n in ngram_sizes:
            for start in range(len(words) - n + 1):
                if ngram_item_ids := items_by_ngram.get(
                    tuple(words[start : start + n])
                ):
                    matched_positions.update(range(start, start + n))
                    matched_ids |= ngram_item_ids
        runs = (
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
            )
        )
        item_ids = sorted(
            matched_ids, key=lambda matched_id: (matched_id is not None, matched_id)
        )
        yield doc_id, len(words), len(matched_positions), [
            (run[0], run[-1] + 1) for run in runs
        ], item_ids


def benchmark(spark, items):
    df = spark.createDataFrame(items, "item_id long, text string")
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("key", "item", "words", "window", "width", "doc_id")
        }
    )


def plain(result_df):
    return to_sorted_tuples(
        (*row[:3], list(map(tuple, row.spans)), row.item_ids)
        for row in result_df.collect()
    )


def test_edge_case_documents_and_benchmark_items(spark):
    shared_words = generate_text("shared", 120).split()
    long_doc_words = generate_text("long", 60_000).split()
    items = [
        (9, " ".join(shared_words[:10])),
        (10, ", ".join(shared_words[5:40]).upper()),
        (10, " ".join(shared_words[-12:])),
    ]
    items += [
        (None, " ".join(long_doc_words[-30:])),
        (None, "WORDS"),
        (2, " ".join(long_doc_words[:20_000])),
        (3, None),
        (4, " ?! "),
    ]
    items += [
        (5, "İ ß 漢字"),
        (6, "two words more"),
        (7, "a-b"),
        (7, "a-b"),
        (-8, "y" * 100_000),
    ]
    documents_df = make_documents_df(
        spark,
        edge_case_rows(),
        clashing=(
            *CONFLICTING_COLUMNS,
            "words",
            "window",
            "spans",
            "item_id",
            "fingerprint",
        ),
    )
    result_df = find_contamination(documents_df, benchmark(spark, items))
    expected = list(brute_force(edge_case_rows(), items))
    assert plain(result_df) == to_sorted_tuples(expected)

    clean_df = drop_contaminated(documents_df, result_df, max_share=0.2)
    assert clean_df.columns == documents_df.columns
    assert to_sorted_tuples(clean_df, "doc_id") == to_sorted_tuples(
        row[:1] for row in expected if row[2] <= 0.2 * row[1]
    )


@pytest.mark.parametrize(
    ("window", "gram", "shortest"), [(10, 5, 10), (10, 5, 7), (10, 3, 2), (4, 9, 3)]
)
def test_finds_all_matches_with_hash_ties_and_broadcast_disabled(
    spark, with_settings, window, gram, shortest
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(shortest)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices("abc", (5, 3, 1), k=num_words))

    items = [(i, generate_repetitive_text(shortest + i % 12)) for i in range(24)] + [
        (99, "a " * 30)
    ]
    rows = [(i, generate_repetitive_text(i % 90)) for i in range(300)] + [
        (999, "a " * 40)
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), benchmark(spark, items), window, gram
    )
    assert plain(result_df) == to_sorted_tuples(brute_force(rows, items, window))


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *cols: (
            original_hash(*cols) % 3 if len(cols) == 5 else original_hash(*cols)
        ),
    )
    items = [(1, generate_text(1, 30))]
    rows = [
        (1, generate_text(1, 9)),
        (2, generate_text(1, 10)),
        (3, generate_text(3, 200)),
    ]
    assert plain(
        find_contamination(make_documents_df(spark, rows), benchmark(spark, items))
    ) == to_sorted_tuples(brute_force(rows, items))


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "one")]), (edge_case_rows(), [])],
    ids=["no documents", "no items"],
)
def test_empty_tables(spark, rows, items):
    assert plain(
        find_contamination(make_documents_df(spark, rows), benchmark(spark, items))
    ) == to_sorted_tuples(brute_force(rows, items))


def test_winnowing_has_expected_density_without_python_udfs(spark):
    texts_df = make_documents_df(
        spark, [(1, generate_text(1, 20_000))], clashing=()
    ).withColumnRenamed("doc_id", "key")
    fingerprints_df = compute_fingerprints(texts_df, [10], 5)
    plan = fingerprints_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") <= 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    positions = sorted(row.at for row in fingerprints_df.collect())
    assert len(positions) == pytest.approx(20_000 * 2 / 7, rel=0.03)
    assert max(next_pos - pos for pos, next_pos in zip(positions, positions[1:])) == 6


def test_job_matches_brute_force_and_duckdb(spark, data_dir, supplied_rows):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, _, ids in brute_force(supplied_rows, items)
    ]
    assert any(row[-1] for row in expected)
    duckdb_rows = query_duckdb(jobs_sql.BENCHMARK_CONTAMINATION, data_dir)
    assert_rows(jobs.benchmark_contamination(spark, data_dir), expected, duckdb_rows)
