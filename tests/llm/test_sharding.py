from collections import Counter
from zlib import crc32

import pytest

from reportloom.llm import jobs
from reportloom.llm.sharding import assign_shards, size_in_bytes, write_shards
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)


def brute_force(rows, num_shards):
    sorted_rows = sorted(
        rows, key=lambda row: [() if value is None else (value,) for value in row[:2]]
    )
    sizes = [len((text or "").encode()) + 1 for _, text, *_ in sorted_rows]
    rows_per_shard = Counter()
    offset = 0
    total_bytes = sum(sizes)
    for (doc_id, text, *_), size in zip(sorted_rows, sizes):
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        yield doc_id, text, shard, rows_per_shard[shard]
        rows_per_shard[shard] += 1
        offset += size


@pytest.mark.parametrize(
    "rows",
    [
        edge_case_rows(),
        [],
        [(7, "tied")] * 400
        + [(doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(800)],
    ],
    ids=["odd", "empty", "ties"],
)
def test_assigns_shards_by_row_midpoint_offset(spark, with_settings, rows):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents_df = make_documents_df(
        spark, rows, clashing=("row", "size", "part", "slot", "a.b")
    )
    sharded_df = assign_shards(
        documents_df, 5, size_in_bytes("text"), ["doc_id", "text"]
    )
    assert sharded_df.columns == [*documents_df.columns, "shard"]
    assert sharded_df.select("doc_id", "text", "shard", "slot").collect() == list(
        brute_force(rows, 5)
    )


def test_written_shards_contain_each_document_once(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(200)]
    write_shards(make_documents_df(spark, rows), str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(
        written_df, "doc_id", "text", "shard", "slot"
    ) == to_sorted_tuples(brute_force(rows, 4))


def test_job_balances_shards_by_byte_size(spark, data_dir, supplied_rows):
    rows = jobs.balanced_shards(spark, data_dir).collect()
    assert to_sorted_tuples(rows) == to_sorted_tuples(
        (
            doc_id,
            len(text.encode()) + 1,
            crc32(text.encode()),
            "bytes",
            shard,
            slot,
            None,
        )
        for doc_id, text, shard, slot in brute_force(supplied_rows, 16)
    )
    target_shard_size = sum(row.size for row in rows) / 16
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(sum(row.size for row in rows if row.shard == shard) - target_shard_size)
        <= max_row_size
        for shard in range(16)
    )
