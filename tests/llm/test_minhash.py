from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reportloom.llm import jobs, minhash_strays
from reportloom.llm.minhash import drop_near_duplicates, near_duplicates
from reportloom.llm.minhash_tiles import MinHash
from tests.llm.corpus import (
    classes,
    apply_random_edits,
    make_documents_df,
    edge_case_rows,
    generate_text,
    min_id,
    to_sorted_tuples,
    split_words,
)


def brute_force(rows):
    word_lists = [split_words(row[1]) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    intersection_sizes = Counter()
    for row_indices, count in Counter(map(tuple, inverted_index.values())).items():
        intersection_sizes.update(dict.fromkeys(combinations(row_indices, 2), count))
    edges = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    cluster_ids = [
        min_id(rows[member][0] for member in cluster)
        for cluster in classes(len(rows), edges)
    ]
    return to_sorted_tuples(
        (row[0], len(shingle_set), cluster_id, row[0] == cluster_id)
        for row, shingle_set, cluster_id in zip(rows, shingle_sets, cluster_ids)
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_reference(spark, rows):
    assert to_sorted_tuples(
        near_duplicates(make_documents_df(spark, rows)).collect()
    ) == brute_force(rows)


def test_finds_all_near_duplicates_when_candidate_groups_span_many_blocks(spark):
    base_text = generate_text("family", 150)
    passage = generate_text("passage", 100)
    texts = [apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(200)]
    texts += [f"{passage} {generate_text(seed, 12 + seed % 20)}" for seed in range(150)]
    edited_text = generate_text("chain", 100)
    texts += [
        edited_text := apply_random_edits(edited_text, seed, 2) for seed in range(40)
    ]
    for seed in range(40):
        # Sharing 30 of 40 shingles exactly meets the 0.75 Jaccard threshold; 29 falls below it.
        words = [f"w{seed}_{position}" for position in range(44)]
        texts += [" ".join(words), " ".join(words[: 33 + seed % 2])]
    rows = [(i * 37 % 1009, text) for i, text in enumerate(texts)]
    assert to_sorted_tuples(
        near_duplicates(
            make_documents_df(spark, rows), shingles_per_block=4000
        ).collect()
    ) == brute_force(rows)


def test_compares_templated_pages_without_text_column(spark, monkeypatch):
    template = generate_text("template", 100)
    captured_dfs = []
    original_per_tile = minhash_strays._per_tile
    monkeypatch.setattr(
        minhash_strays,
        "_per_tile",
        lambda df, *args: captured_dfs.append(df) or original_per_tile(df, *args),
    )
    # Pages have a Jaccard similarity of 0.6 to 0.74. Those that also share their first words after the template
    # fall just above or below the 0.75 threshold.
    texts = [f"{template} {generate_text(seed, 17 + seed % 15)}" for seed in range(400)]
    texts += [
        f"{template} {generate_text(seed, seed % 12)} {generate_text(f'other {seed}', 20)}"
        for seed in range(100)
    ]
    rows = [(i * 37 % 1009, text) for i, text in enumerate(texts)]
    expected = brute_force(rows)
    assert 10 < sum(not is_canonical for *_, is_canonical in expected) < 250
    assert (
        to_sorted_tuples(
            near_duplicates(
                make_documents_df(spark, rows), shingles_per_block=4000
            ).collect()
        )
        == expected
    )
    assert len(captured_dfs) == 2 and not any(
        "text" in df.columns for df in captured_dfs
    )


def test_keeps_one_document_per_cluster(spark):
    documents_df = make_documents_df(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id") == to_sorted_tuples(
        zip([1, 3, 5, 6, 7, 8, 8, 10, -11, 2**62, None, None])
    )


def test_min_matches_scales_with_similarity_threshold():
    assert [MinHash(similarity).min_matches for similarity in (0.5, 0.75, 1.0)] == [
        30,
        55,
        96,
    ]
    with pytest.raises(ValueError):
        MinHash(coordinates=2)


def test_job_matches_reference_after_shuffle_file_loss(spark, data_dir, supplied_rows):
    result_df = jobs.minhash_dedup(spark, data_dir)
    expected = brute_force(supplied_rows)
    assert to_sorted_tuples(result_df.collect()) == expected
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_sorted_tuples(result_df.collect()) == expected
