"""Tests for publishing, upserting and reading Store tables."""

import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from reportloom.folders import HadoopFolder
from reportloom.sinks import store as store_module
from reportloom.sinks.formats import FILE, LINE, Table
from reportloom.sinks.store import Store, with_deletes
from tests.compare import (
    assert_rows,
    read_csv_rows,
    read_json_lines,
    collect_sorted_rows,
)
from tests.odd_sample import EDGE_CASE_TEXTS

PLAIN_TABLE = Table("plain")
KEYED_TABLE = Table("keyed", key=("key",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, value string")


def test_publish_replaces_all_tables_without_deleting_files(store, pairs):
    old_path = store.publish(
        {PLAIN_TABLE: pairs((1, "old")), KEYED_TABLE: pairs()}
    ).path("plain")
    store.publish({PLAIN_TABLE: pairs((2, "new"))})
    assert store.table_names() == ["plain"]
    assert collect_sorted_rows(store.read("plain")) == [(2, "new")]
    assert Path(old_path).exists()
    assert store.obsolete_paths() == [str(Path(old_path).parent)]


def test_reads_during_load_reuse_directory_listing(store, pairs, monkeypatch):
    store.publish({PLAIN_TABLE: pairs((1, "a"))})
    list_calls = []
    original_names = HadoopFolder.names
    monkeypatch.setattr(
        HadoopFolder,
        "names",
        lambda folder: list_calls.append(folder) or original_names(folder),
    )
    with store.load("more") as load:
        assert store.table_names() == ["plain"] and not store.has_load("more")
        load.write({PLAIN_TABLE: store.read("plain")})
    assert len(list_calls) == 1
    assert collect_sorted_rows(store.read("plain")) == [(1, "a"), (1, "a")]


def test_interrupted_load_is_not_visible_and_can_be_retried(
    spark, store, pairs, stopping_at
):
    store.publish({PLAIN_TABLE: pairs((1, "a"))})
    with stopping_at("more"), store.load("more") as load:
        load.write({PLAIN_TABLE: pairs((2, "b"))})
    reopened_store = Store(spark, store.root)
    assert not reopened_store.has_load("more")
    assert collect_sorted_rows(reopened_store.read("plain")) == [(1, "a")]
    with reopened_store.load("more") as load:
        load.write({PLAIN_TABLE: pairs((2, "b"))})
    assert collect_sorted_rows(store.read("plain")) == [(1, "a"), (2, "b")]


def test_publish_commits_no_tables_if_one_write_fails(spark, store, pairs):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.publish(
            {
                PLAIN_TABLE: pairs((1, "a")),
                KEYED_TABLE: spark.range(1).selectExpr("1 DIV id AS key"),
            }
        )
    with pytest.raises(KeyError):
        store.read("plain")


def test_loads_upsert_and_delete_by_key_across_compaction(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "LOADS_PER_MERGE", 2)
    loads = [
        (
            pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")),
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        ),
        (
            with_deletes(pairs((1, "e")), pairs((1, ""), (2, "")).select("key")),
            [(1, "e"), (3, "d")],
        ),
        (pairs((2, "f"), (2, "f")), [(1, "e"), (2, "f"), (2, "f"), (3, "d")]),
        (
            with_deletes(pairs(), pairs((3, "")).select("key")),
            [(1, "e"), (2, "f"), (2, "f")],
        ),
    ]
    loads += [
        (with_deletes(pairs(), pairs((2, "")).select("key")), [(1, "e")]),
        (pairs(), [(1, "e")]),
    ]
    active_load_counts = []
    for i, (changes_df, expected) in enumerate(loads):
        with store.load(f"load-{i}") as load:
            load.write({KEYED_TABLE: changes_df, PLAIN_TABLE: pairs((i, ""))})
        store.compact()
        assert collect_sorted_rows(store.read("keyed")) == expected
        active_load_counts.append(len(store.load_names()))
    assert active_load_counts == [1, 1, 2, 1, 2, 2]
    assert collect_sorted_rows(Store(store.spark, store.root).read("plain"), "key") == [
        (i,) for i in range(6)
    ]
    assert store.has_load("load-0")


def test_compaction_merges_load_backlog_in_one_pass(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "LOADS_PER_MERGE", 2)
    for i in range(5):
        with store.load(f"load-{i}") as load:
            load.write({PLAIN_TABLE: pairs((i, ""))})
    store.compact()
    assert (
        store.load_names() == ["merged"]
        and len(list(Path(store.root).glob("*-merged"))) == 1
    )
    assert collect_sorted_rows(store.read("plain"), "key") == [(i,) for i in range(5)]


def test_load_rejects_path_traversal_in_name(store):
    with pytest.raises(ValueError, match="load name"), store.load("../elsewhere"):
        pass


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_values_round_trip_in_each_format(spark, store, file_format):
    timestamp = datetime.datetime(2026, 3, 8, 2, 30, 0, 123456)
    rows = [
        (text, Decimal("-0.10"), datetime.date(1500, 3, 1), timestamp, "02")
        for text in [*EDGE_CASE_TEXTS, None, "\r"]
    ]
    schema = (
        "text string, amount decimal(18,2), day date, moment timestamp_ntz, part string"
    )
    df = spark.createDataFrame(rows, schema)
    assert_rows(
        store.publish({Table("t", file_format, partition_by=("part",)): df}).read("t"),
        rows,
    )


def test_csv_preserves_file_names_row_order_and_edge_case_text(spark, store):
    texts = [*EDGE_CASE_TEXTS, None, "\r", "x" * 100_000]
    rows = [("a b/one.csv", -line, text) for line, text in enumerate(texts)]
    store.publish({Table("t", "csv"): spark.createDataFrame(rows, [FILE, LINE, "a,b"])})
    assert read_csv_rows(f"{store.path('t')}/a b/one.csv") == [
        ["a,b"],
        *([text or ""] for text in reversed(texts)),
    ]
    assert [row["a,b"] for row in store.read("t").orderBy(LINE).collect()] == texts[
        ::-1
    ]


def test_nested_column_is_written_as_json_and_read_as_string(spark, store):
    table = Table("t", "json", partition_by=("part",), nested="payload")
    rows = [(',"payload":}', 1, '{"a":null,"payload":[1]}'), (None, 2, '"📦"')]
    df = spark.createDataFrame(rows, "note string, part bigint, payload string")
    assert_rows(store.publish({table: df}).read("t"), rows)
    assert {"note": None, "part": 2, "payload": "📦"} in read_json_lines(
        store.path("t")
    )
    assert_rows(store.publish({table: df.limit(0)}).read("t"), [])
