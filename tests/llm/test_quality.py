import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from reportloom.llm import jobs
from reportloom.llm.kneser_ney import discounts, train_kneser_ney
from reportloom.llm.quality import classify_quality, train_on_labelled
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
    split_words,
)

TRUSTED_ROWS = [
    (doc_id, generate_text(doc_id, 80), "en") for doc_id in range(100, 200)
] + edge_case_rows()[:12]


class ReferenceKneserNey:
    """Recursive, dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            self.discounts[n] = (0, *discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in next_counts.values()
                ),
            )
            for context, next_counts in self.after.items()
        }

    def ngrams(self, text):
        tokens = ["begin"] * (self.order - 1) + split_words(text) + ["end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def p(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        if ngram[:-1] not in self.sums:
            return self.p(ngram[1:])
        (total, discount_mass), count = self.sums[ngram[:-1]], self.after[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * self.p(ngram[1:])
        ) / total

    def perplexity(self, text):
        ngrams = self.ngrams(text)
        return math.exp(-sum(math.log(self.p(ngram)) for ngram in ngrams) / len(ngrams))


def test_discounts_match_expected_and_reference_probabilities_sum_to_one():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    model = ReferenceKneserNey([row[1] for row in TRUSTED_ROWS], 3)
    for ngram in model.ngrams(TRUSTED_ROWS[0][1])[:4]:
        assert sum(
            model.p((*ngram[:-1], word)) for word in [*model.after[()], "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, max_slots", [(3, 4096), (1, 1)])
def test_perplexities_and_thresholds_match_reference(spark, order, max_slots):
    rows = (
        edge_case_rows()
        + TRUSTED_ROWS[:5]
        + [
            (n, generate_text(n, 50), ("en", "de", None)[n % 3])
            for n in range(300, 390)
        ]
    )
    reference_model = ReferenceKneserNey([row[1] for row in TRUSTED_ROWS], order)
    model = train_kneser_ney(
        make_documents_df(spark, TRUSTED_ROWS), order, max_slots=max_slots
    )
    result = classify_quality(
        make_documents_df(spark, rows), model, keep_quantile=0.8
    ).collect()
    assert to_sorted_tuples(
        (*row[:3], f"{row.perplexity:.7g}") for row in result
    ) == to_sorted_tuples(
        (
            row[0],
            row[2],
            len(split_words(row[1])) + 1,
            f"{reference_model.perplexity(row[1]):.7g}",
        )
        for row in rows
    )
    for row in result:
        lang_perplexities = sorted(
            other.perplexity for other in result if other.lang == row.lang
        )
        assert (
            1
            <= row.threshold
            / lang_perplexities[math.ceil(0.8 * len(lang_perplexities)) - 1]
            < 1.0011
        )
        assert row.kept == (row.perplexity <= row.threshold)


def test_training_documents_do_not_lower_held_out_threshold(spark):
    training_rows = [
        (doc_id, row[1], "en" if doc_id else "alone")
        for doc_id, row in enumerate(TRUSTED_ROWS)
    ]
    held_out_rows = [
        (doc_id, generate_text(doc_id, 50), "en") for doc_id in range(1000, 1040)
    ]
    model = train_kneser_ney(make_documents_df(spark, training_rows), 2)
    result = classify_quality(
        make_documents_df(spark, training_rows + held_out_rows),
        model,
        0.5,
        trained_ids=make_documents_df(spark, training_rows),
    ).collect()
    assert {row.doc_id for row in result if row.trained} == {
        row[0] for row in training_rows
    }
    assert sum(row.kept for row in result if not row.trained) == 20
    assert [row.kept for row in result if row.lang == "alone"] == [True]


def test_keeps_all_documents_without_trusted_training_data(spark):
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, None), (None, 1), (999, 1)], "doc_id long, quality int"
    )
    model = train_on_labelled(
        make_documents_df(spark, edge_case_rows()), labels_df, order=2
    )
    classified_df = classify_quality(make_documents_df(spark, edge_case_rows()), model)
    assert to_sorted_tuples(classified_df, "perplexity", "kept") == [(1, True)] * len(
        edge_case_rows()
    )
    assert classify_quality(make_documents_df(spark, []), model).collect() == []


def test_job_drops_low_quality_and_keeps_high_quality_documents(spark, data_root):
    dataset_dir = data_root / "sf0.1"
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(dataset_dir / "labels.parquet").to_pylist()
    }
    classified_df = jobs.perplexity_quality(spark, str(dataset_dir), max_trusted=500)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in classified_df.collect()
    )
    assert (
        confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
