import re

import pytest

import corpus_pipeline
from reportloom import session
from reportloom.llm.jobs import SOURCE_WEIGHTS, read_corpus_table
from reportloom.llm.mixing import mix_sources
from reportloom.llm.rows import stored
from tests.llm import test_minhash
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    to_sorted_tuples,
    split_words,
)
from tests.llm.test_mixing import scheduled_ids, compute_sizes_and_targets


def collect_stage_outputs(spark, documents_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        documents_df = stored(stage(spark, documents_df, data_dir))
        yield documents_df.collect()


def test_each_stage_processes_previous_stage_output(spark, data_dir, supplied_rows):
    rows = supplied_rows + [
        (row[0] and row[0] + 10**6, *row[1:]) for row in edge_case_rows()
    ]
    documents_df = make_documents_df(
        spark,
        rows,
        clashing=(
            *CONFLICTING_COLUMNS,
            "text_hash",
            "token_ids",
            "decoded",
            "position",
        ),
    )
    non_toxic, exact_deduped, near_deduped, mixed, encoded = collect_stage_outputs(
        spark, documents_df, data_dir
    )
    assert all(
        list(rows[0].asDict()) == documents_df.columns
        for rows in (non_toxic, exact_deduped, near_deduped)
    )
    assert list(mixed[0].asDict()) == [*documents_df.columns, "mix_position"]

    labels = read_corpus_table(spark, data_dir, "labels").collect()
    non_toxic_ids = {row.doc_id for row in non_toxic}
    assert sum(
        (label.doc_id in non_toxic_ids) == label.toxic for label in labels
    ) < 0.03 * len(labels)

    def normalize_texts(rows):
        return sorted(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "") for row in rows)

    assert normalize_texts(exact_deduped) == sorted(set(normalize_texts(non_toxic)))
    expected_rows = [row for row in test_minhash.brute_force(exact_deduped) if row[3]]
    assert to_sorted_tuples(row[:1] for row in near_deduped) == to_sorted_tuples(
        row[:1] for row in expected_rows
    )

    for source, target in compute_sizes_and_targets([row[:4] for row in near_deduped])[
        1
    ].items():
        max_doc_words = max(
            len(split_words(row.text)) for row in near_deduped if row.source == source
        )
        sampled_words = sum(
            len(split_words(row.text)) for row in mixed if row.source == source
        )
        assert sampled_words == pytest.approx(target, abs=max_doc_words / 2 + 1)

    schedule = scheduled_ids(
        mix_sources(
            make_documents_df(spark, [row[:4] for row in near_deduped]), SOURCE_WEIGHTS
        )
    )
    assert [
        row.doc_id for row in sorted(encoded, key=lambda row: row.mix_position)
    ] == schedule
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_tables(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    for name in ("documents", "labels"):
        read_corpus_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(list((tmp_path / "reportloom").iterdir())) == 1
