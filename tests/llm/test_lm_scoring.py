import math
from collections import Counter
from zlib import crc32

import numpy as np

from reportloom.llm import bloom, jobs
from reportloom.llm.lm_scoring import score_documents, train_bloom_model
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
    split_words,
)


def ngrams(text, n):
    tokens = ["begin"] * (n - 1) + split_words(text) + ["end"]
    return list(zip(*(tokens[offset:] for offset in range(n))))


def baseline(training_rows, rows):
    counts = Counter(token for row in training_rows for token in ngrams(row[1], 1))
    total = counts.total() + len(counts) + 1
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in ngrams(text, 1)]
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), f"{sum(math.log10((count + 1) / total) for count in token_counts):.8g}"


def make_exact_scorer(training_rows, order):
    """Return a scoring function that applies the model's quantisation and smoothing to exact n-gram counts."""
    counts = [
        Counter(ngram for row in training_rows for ngram in ngrams(row[1], n))
        for n in range(1, order + 1)
    ]
    total_tokens = counts[0].total()

    def quantised_count(ngram):
        count = (
            len(training_rows)
            if ngram[-1] == "begin"
            else counts[len(ngram) - 1][ngram]
        )
        return (3 * 2 ** (count.bit_length() - 1) - 1) / 2 if count else 0

    def probability(ngram):
        if len(ngram) == 1:
            return (quantised_count(ngram) + 1) / (total_tokens + len(counts[0]) + 1)
        weight = (
            1 - len(counts[len(ngram) - 1]) / (total_tokens + 1)
            if quantised_count(ngram[:-1])
            else 0
        )
        return weight * quantised_count(ngram) / (quantised_count(ngram[:-1]) or 1) + (
            1 - weight
        ) * probability(ngram[1:])

    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in ngrams(text, order)
    )


def test_bloom_filter_rarely_overestimates_and_never_underestimates():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = rng.zipf(2, 100_000)
    counts[50_000:] = 0
    segment = bloom.build_segment(keys[:50_000], counts[:50_000])
    level_errors = bloom.read_levels(segment, np.array([0, len(segment)]), keys) - [
        int(count).bit_length() for count in counts
    ]
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015


def test_scores_are_independent_of_broadcast_limit(spark):
    training_rows = [
        (doc_id, generate_text(doc_id, 80)) for doc_id in range(100, 300)
    ] + edge_case_rows()[:12]
    rows = edge_case_rows() + [
        (doc_id, generate_text(doc_id, 80)) for doc_id in range(200, 900)
    ]
    model = train_bloom_model(
        make_documents_df(spark, training_rows),
        order=3,
        text_bytes_per_segment=10_000,
        max_slots=64,
    )
    result = score_documents(make_documents_df(spark, rows), model).collect()
    assert to_sorted_tuples(
        (*row[:3], f"{row.base_score:.8g}") for row in result
    ) == to_sorted_tuples(baseline(training_rows, rows))

    for num_broadcast_segments in (0, model.segment_count // 2):
        broadcast_limit = num_broadcast_segments * model.largest_segment_bytes
        scored_df = score_documents(
            make_documents_df(spark, rows, partitions=2),
            model,
            max_broadcast_bytes=broadcast_limit,
        )
        assert to_sorted_tuples(
            scored_df.drop("base_score").collect()
        ) == to_sorted_tuples((*row[:3], row.score) for row in result)

    exact_scorer = make_exact_scorer(training_rows, 3)
    errors = [
        row.score / exact_scorer(generate_text(row.doc_id, 80)) - 1
        for row in result
        if row.doc_id in range(200, 900)
    ]
    assert np.abs(errors).mean() < 0.02 and np.isclose(errors, 0).any()


def test_handles_empty_training_and_scoring_input(spark):
    model = train_bloom_model(make_documents_df(spark, []))
    scored_df = score_documents(make_documents_df(spark, edge_case_rows()), model)
    assert set(to_sorted_tuples(scored_df, "n_known", "base_score", "score")) == {
        (0, 0, 0)
    }
    for broadcast_limit in (0, 1 << 20):
        assert (
            score_documents(
                make_documents_df(spark, []), model, max_broadcast_bytes=broadcast_limit
            ).collect()
            == []
        )


def test_job_excludes_held_out_fold_from_training(spark, data_dir, supplied_rows):
    training_rows = [
        row for row in supplied_rows if crc32(str(row[0]).encode()) % 7 != 2
    ]
    result = jobs.language_model_scores(spark, data_dir).collect()
    actual = (
        (row.doc_id, row.n_tokens, row.n_known, f"{row.base_score:.8g}")
        for row in result
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        baseline(training_rows, supplied_rows)
    )
    assert {row.doc_id for row in result if not row.held_out} == {
        row[0] for row in training_rows
    }
    assert {row.train_tokens for row in result} == {
        sum(row.n_tokens for row in result if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0

    exact_scorer = make_exact_scorer(training_rows, 2)
    texts = {row[0]: row[1] for row in supplied_rows}
    errors = np.abs([row.score / exact_scorer(texts[row.doc_id]) - 1 for row in result])
    assert errors.mean() < 0.01 and np.isclose(errors, 0).any()
