import math
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reportloom.llm import jobs, jobs_sql
from reportloom.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    plan_merge_rounds,
)
from tests.compare import assert_rows, query_duckdb
from tests.llm.corpus import make_documents_df, edge_case_rows, min_id, to_sorted_tuples


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return to_sorted_tuples(
        (
            doc_id,
            min_id(ids),
            len(ids),
            i == ids.index(min_id(ids)),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for i, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_keeps_one_row_per_distinct_text(spark, rows):
    documents_df = make_documents_df(spark, rows)
    assert to_sorted_tuples(exact_duplicates(documents_df).collect()) == brute_force(
        rows
    )
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id") == to_sorted_tuples(
        row[:1] for row in brute_force(rows) if row[3]
    )


def test_deep_merge_tree_with_many_ranges_and_skewed_text(spark):
    rows = [
        (i - 500, "common" if i % 3 == 0 else f"text {i % 700}") for i in range(3000)
    ]
    result_df = exact_duplicates(
        make_documents_df(spark, rows, partitions=13), fan_in=2, digests_per_range=100
    )
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("FlatMapGroupsInArrow")
        == 4
    )
    assert to_sorted_tuples(result_df.collect()) == brute_force(rows)


def test_merge_sizes_stay_bounded_in_every_round_for_billions_of_digests():
    num_partitions = 800_000
    digests_per_partition = 60_000
    rounds = plan_merge_rounds(
        num_partitions * digests_per_partition,
        num_partitions,
        digests_per_partition,
        fan_in=8,
        digests_per_range=200_000,
    )
    merge_counts = [
        math.ceil(num_partitions / 8**round_no) * num_ranges
        for round_no, num_ranges in enumerate(rounds, 1)
    ]
    assert len(merge_counts) == 7 and all(
        100_000 <= num_partitions * digests_per_partition / count <= 200_000
        for count in merge_counts
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00" * 32))
    result_df = exact_duplicates(
        make_documents_df(spark, [(1, "ab"), (2, "cd"), (3, "ab")])
    )
    assert to_sorted_tuples(result_df, "doc_id", "keep_id") == [(1, 1), (2, 2), (3, 1)]


def test_job_matches_brute_force_and_duckdb(spark, data_dir, supplied_rows):
    assert_rows(
        jobs.exact_dedup(spark, data_dir),
        brute_force(supplied_rows),
        query_duckdb(jobs_sql.EXACT_DEDUP, data_dir),
    )
