from collections import Counter
from itertools import cycle, groupby

import pytest

from reportloom.llm import jobs
from reportloom.llm.mixing import mix_sources
from reportloom.llm.sharding import write_shards
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
    split_words,
)

ROWS = [
    (n, generate_text(n, 5 + n % 40), "en", "abbbbbbccd"[n % 10] if n % 200 else "e")
    for n in range(600)
]


def compute_sizes_and_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(jobs.SOURCE_WEIGHTS),
        )
    )
    capped_targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(capped_targets.values())) / sum(
            weights[source] for source in sizes.keys() - capped_targets.keys()
        )
        targets = {
            source: weight * words_per_weight for source, weight in weights.items()
        } | capped_targets
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return sizes, targets
        capped_targets |= newly_capped


def scheduled_ids(mix):
    """Return document IDs in scheduled start order, skipping occurrences with under half their words sampled."""
    sizes = {row.row: row.size for row in mix.sized.collect()}
    sampled_words = Counter()
    for piece in mix.pieces.orderBy("slot", "position").collect():
        sampled_words[piece.doc_id, piece.row, piece.epoch] += piece.words
    return [
        doc_id
        for (doc_id, row_id, _), word_count in sampled_words.items()
        if 2 * word_count >= sizes[row_id]
    ]


def assert_usage_matches_targets(usage_rows, rows):
    sizes, targets = compute_sizes_and_targets(rows)
    assert to_sorted_tuples(row[:2] for row in usage_rows) == to_sorted_tuples(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in usage_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        epochs = target / (sizes[source] or 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                int(epochs) * row.size
                <= row.taken
                <= min(int(epochs) + 1, 3) * row.size
            )


@pytest.mark.parametrize("rows", [edge_case_rows(), ROWS], ids=["odd", "hot source"])
def test_each_source_meets_its_target(spark, rows):
    mix = mix_sources(
        make_documents_df(spark, rows),
        jobs.SOURCE_WEIGHTS,
        block_words=16,
        rows_per_bucket=50,
    )
    assert_usage_matches_targets(mix.usage().collect(), rows)


def test_interleaves_sources_proportionally_and_deterministically(spark):
    def collect_schedule(rows, partitions):
        mix = mix_sources(
            make_documents_df(spark, rows, partitions),
            {"a": 1, "b": 4, "c": 3},
            block_words=16,
            rows_per_bucket=50,
        )
        return mix.pieces.drop("row").orderBy("slot", "position").collect()

    schedule = collect_schedule(ROWS, 2)
    assert schedule == collect_schedule(ROWS[::-1], 7)
    blocks = [list(block) for _, block in groupby(schedule, lambda piece: piece.slot)]
    assert sum(sum(piece.words for piece in block) != 16 for block in blocks) <= 3
    blocks_per_source = Counter()
    for count, block in enumerate(blocks, 1):
        (source,) = {piece.source for piece in block}
        blocks_per_source[source] += 1
        assert all(
            abs(blocks_per_source[name] - count * weight / 8) < 6
            for name, weight in {"a": 1, "b": 4, "c": 3}.items()
        )
    assert blocks_per_source.keys() == {"a", "b", "c"}


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows(), ROWS + [(0, "same old row", "en", "a")] * 90],
    ids=["odd", "repeats"],
)
def test_whole_document_counts_match_rounded_usage(spark, rows):
    documents_df = make_documents_df(spark, rows)
    mix = mix_sources(documents_df, jobs.SOURCE_WEIGHTS)
    usage_rows = [row for row in mix.usage().collect() if row.taken]
    mixed_df = mix.whole_documents()
    assert mixed_df.columns == [*documents_df.columns, "mix_position"]
    assert to_sorted_tuples(mixed_df, "doc_id", "source") == to_sorted_tuples(
        (row.doc_id, row.source)
        for row in usage_rows
        for _ in range(int(row.taken / row.size + 0.5))
    )


def test_shards_preserve_order_of_mix_read_from_multiple_files(spark, tmp_path):
    documents_df = make_documents_df(spark, ROWS, clashing=["mix_position"])
    mix = mix_sources(
        documents_df, {"a": 5, "b": 2, "c": 1}, budget=1.5, block_words=64
    )
    mix.whole_documents().write.option("maxRecordsPerFile", 50).parquet(
        f"{tmp_path}/mix"
    )
    write_shards(spark.read.parquet(f"{tmp_path}/mix"), f"{tmp_path}/shards", shards=7)
    sharded_rows = (
        spark.read.parquet(f"{tmp_path}/shards").orderBy("shard", "slot").collect()
    )
    assert [row.doc_id for row in sharded_rows] == scheduled_ids(mix)
    assert (
        len({row.mix_position for row in sharded_rows}) == len(sharded_rows) > len(ROWS)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "en", "a")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_null_text(spark, rows):
    assert to_sorted_tuples(
        mix_sources(make_documents_df(spark, rows), [1]).usage().collect()
    ) == [(1, 0, 0, 0.0, 0, "a")] * len(rows)


def test_job_meets_targets_without_python_udfs_or_cross_joins(
    spark, data_dir, supplied_rows
):
    usage_df = jobs.source_mix(spark, data_dir)
    assert_usage_matches_targets(usage_df.collect(), supplied_rows)
    plan = usage_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
