import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reportloom.llm import jobs
from reportloom.llm.crf import Field, fit_crf
from reportloom.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from reportloom.llm.toxicity_model import ToxicityModel
from tests.llm.corpus import (
    apply_random_edits,
    make_documents_df,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

# Synthetic insults used only in tests.
INSULTS = ("zorgwit", "zorgface", "quüx")
LABELS_SCHEMA = "doc_id long, toxic int, spans array<struct<start: int, end: int>>"


def make_toxic_text(seed, num_words):
    prefix = generate_text(seed, num_words // 2)
    insult = " ".join(random.Random(seed).choices(INSULTS, k=2))
    return f"{prefix} {insult}, {generate_text(-seed, num_words // 2)}", (
        len(prefix) + 1,
        len(prefix) + 1 + len(insult),
    )


@pytest.fixture(scope="module", params=[None, "spans"])
def model(request, spark):
    toxic_examples = {
        doc_id: make_toxic_text(doc_id, 60) for doc_id in range(1000, 1060)
    }
    rows = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100, 500)] + [
        (n, text) for n, (text, _) in toxic_examples.items()
    ]
    labels = [(row[0], 0, None) for row in rows + edge_case_rows()] + [
        (n, 1, [span]) for n, (_, span) in toxic_examples.items()
    ]
    labels += [(100, None, None), (None, 1, None), (10**9, 1, None)]
    documents_df = make_documents_df(spark, rows + edge_case_rows())
    return train_toxicity(
        documents_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        spans_col=request.param,
    )


def test_forward_backward_matches_exhaustive_enumeration():
    offsets = np.cumsum([0, *[7, 0, 1, 9] * 20])
    scores = np.random.default_rng(1).normal(size=offsets[-1]) * 3
    posterior = Field(np.zeros(0), 0, 1.5).posterior(scores, offsets)
    for sequence_slice in map(slice, offsets, offsets[1:]):
        tags = np.array(list(product((0, 1), repeat=len(scores[sequence_slice]))))
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ scores[sequence_slice] + 1.5 * pairs.sum(axis=1))
        assert posterior.marginals[sequence_slice] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert posterior.pairs[sequence_slice].sum() == pytest.approx(
            (weights @ pairs).sum() / weights.sum()
        )
        assert posterior.log_partition[sequence_slice].sum() == pytest.approx(
            np.log(weights.sum())
        )


def test_crf_tags_words_using_neighbouring_context():
    word_ids = np.tile([0, 1, 2, 0, 0, 2, 0, 2, 0], 200)
    tags = np.tile([0, 1, 1, 0, 0, 0, 0, 0, 0], 200).astype(bool)
    features = np.array([[-1, 0, 1]])
    offsets = np.arange(0, len(word_ids) + 1, 9)
    crf = fit_crf(features, word_ids, offsets, tags, penalty=0.1, steps=100)
    assert np.array_equal(
        crf.posterior(crf.scores(features)[word_ids], offsets).marginals > 0.5, tags
    )


def test_predicts_scores_and_spans_for_held_out_texts(spark, model):
    toxic_examples = {
        doc_id: make_toxic_text(doc_id, 60) for doc_id in range(2000, 2030)
    }
    long_text = generate_text("long", 50_000)
    toxic_examples[3000] = f"{long_text} {' '.join(INSULTS * 3)}", (
        len(long_text) + 1,
        len(long_text) + 1 + len(" ".join(INSULTS * 3)),
    )
    toxic_examples[3001] = "é\U0001f600“ZORGWIT QUÜX”", (3, 15)
    clean_rows = [
        (doc_id, generate_text(doc_id, 60)) for doc_id in range(5000, 5100)
    ] + edge_case_rows()
    documents_df = make_documents_df(
        spark,
        clean_rows + [(doc_id, text) for doc_id, (text, _) in toxic_examples.items()],
    )

    scored_rows = score_toxicity(documents_df, model).collect()
    assert len(scored_rows) == len(clean_rows) + len(toxic_examples)
    for row in scored_rows:
        assert 0 <= row.score <= 1 and (row.score >= THRESHOLD) == (
            row.doc_id in toxic_examples
        )
        assert row.spans == (
            [toxic_examples[row.doc_id][1]] if row.doc_id in toxic_examples else []
        )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "text") == to_sorted_tuples(
        row[:2] for row in clean_rows
    )


def test_learns_insult_from_three_positive_examples():
    texts = [f"{generate_text(seed, 60)} {'quüx' * (seed < 3)}" for seed in range(36)]
    model = ToxicityModel.fit(pa.array(texts), np.arange(36) < 3, np.ones(36))
    toxic_result, clean_result = model.tag(
        pa.array([f"quüx {generate_text(100, 60)}", generate_text(100, 60)])
    ).to_pylist()
    assert clean_result["score"] < THRESHOLD <= toxic_result["score"] and toxic_result[
        "spans"
    ] == [{"start": 0, "end": 4}]


def count_flagged(model, texts):
    return sum(
        prediction["score"] >= THRESHOLD
        for prediction in model.tag(pa.array(texts)).to_pylist()
    )


def train_model(spark, texts, toxic_ids, spans=None, **train_kwargs):
    labels = [
        (doc_id, int(doc_id in toxic_ids), (spans or {}).get(doc_id))
        for doc_id in range(len(texts))
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    spans_col = spans and "spans"
    return train_toxicity(
        documents_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        spans_col=spans_col,
        **train_kwargs,
    )


def test_learns_from_short_comments_with_long_shared_footer(spark):
    def make_comment(seed, is_toxic):
        return f"{make_toxic_text(seed, 18)[0] if is_toxic else generate_text(seed, 20)} {generate_text('footer', 300)}"

    model = train_model(
        spark,
        [make_comment(doc_id + 1, doc_id < 200) for doc_id in range(1400)],
        range(200),
    )
    toxic_texts, clean_texts = (
        [make_comment(seed, is_toxic) for seed in range(5000, 5040)]
        for is_toxic in (True, False)
    )
    assert (
        count_flagged(model, toxic_texts) == 40
        and count_flagged(model, clean_texts) == 0
    )


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(spark):
    benign_text = " ".join(f"{number}th" for number in range(100, 300))
    texts = [
        f"{apply_random_edits(benign_text, seed, seed % 3)} zorgwit"
        for seed in range(100)
    ]
    texts += [make_toxic_text(seed, 60)[0] for seed in range(100, 130)] + [
        generate_text(seed, 60) for seed in range(300)
    ]
    model = train_model(spark, texts, range(130))
    assert (
        count_flagged(model, [benign_text]) == 0
        and count_flagged(model, [make_toxic_text(999, 60)[0]]) == 1
    )


def test_learns_insult_from_single_document_over_one_megabyte(spark):
    long_text = " ".join(f"{generate_text(f'long {i}', 400)} quüx" for i in range(500))
    texts = [long_text, generate_text("clean", 200_000)] + [
        generate_text(seed, 400) for seed in range(300)
    ]
    model = train_model(spark, texts, [0])
    assert len(long_text.encode()) > 2**20
    assert count_flagged(model, [f"quüx {generate_text(-1, 60)} quüx", long_text]) == 2
    assert count_flagged(model, [generate_text(-1, 60), texts[1]]) == 0


def test_samples_toxic_chunks_of_oversized_document_without_displacing_others(spark):
    padding = generate_text("before", 50_000)
    insults = " ".join(["blargh"] * 40)
    short_examples = [make_toxic_text(seed, 60) for seed in range(1, 30)]
    texts = [f"{padding} {insults} {padding}"] + [text for text, _ in short_examples]
    texts += [generate_text(seed, 60) for seed in range(99)]
    spans = dict(
        enumerate(
            [[(len(padding), len(padding) + len(insults))]]
            + [[span] for _, span in short_examples]
        )
    )
    model = train_model(
        spark, texts, spans, spans, max_sample_bytes=60_000, piece_chars=5_000
    )
    assert (
        count_flagged(
            model,
            [
                f"{generate_text(-1, 60)} blargh blargh blargh",
                make_toxic_text(999, 60)[0],
            ],
        )
        == 2
    )
    assert count_flagged(model, [generate_text(-1, 60)]) == 0


def test_model_trained_without_labels_flags_no_documents(spark):
    empty_model = train_toxicity(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []
    assert drop_toxic(
        make_documents_df(spark, edge_case_rows(), partitions=17), empty_model
    ).count() == len(edge_case_rows())


def reference_score(model, text):
    """Compute a text's score from the model weights using the standard forward-backward algorithm."""
    weights = dict(zip(model.features.to_pylist(), model.field.weights))
    coupling = math.exp(model.field.coupling)
    words = re.findall("[0-9a-z\xc0-\u1fff\u3000-\uffff]+", text.lower())
    features = (
        [f"{word}$", *(word[:n] for n in range(3, min(len(word), 7) + 1))]
        for word in words
    )
    scores = (
        model.field.bias + sum(weights.get(name, 0) for name in word_features)
        for word_features in features
    )
    odds = [math.exp(min(max(score, -30), 30)) for score in scores]

    def run_forward_pass(emissions):
        p_clean, p_toxic = 1.0, 0.0
        for emission in emissions:
            total = 1 + (weight := emission * (p_clean + p_toxic * coupling))
            p_clean, p_toxic = 1 / total, weight / total
            yield weight

    forward = list(run_forward_pass(odds))
    backward = list(run_forward_pass(odds[::-1]))[::-1]
    p_any_toxic = 1 - math.exp(-sum(map(math.log1p, forward)))
    expected_toxic_words = sum(
        alpha * beta / (word_odds + alpha * beta)
        for alpha, beta, word_odds in zip(forward, backward, odds)
    )
    dilution = p_any_toxic * math.log1p(len(words) / (100 * (expected_toxic_words + 1)))
    return 1 / (
        1
        + math.exp(
            -model.calibration
            @ [1, p_any_toxic, math.log1p(expected_toxic_words), dilution]
        )
    )


def test_job_scores_match_reference(spark, data_dir, supplied_rows):
    model = jobs.fit_toxicity_model(spark, data_dir)
    expected = {
        doc_id: reference_score(model, text) for doc_id, text, *_ in supplied_rows
    }
    assert dict(
        to_sorted_tuples(jobs.toxicity_scores(spark, data_dir), "doc_id", "score")
    ) == pytest.approx(expected)


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, data_root):
    dataset_dir = data_root / "sf0.1"
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(dataset_dir / "labels.parquet").to_pylist()
    }
    rows = [
        row
        for row in jobs.toxicity_scores(spark, str(dataset_dir)).collect()
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in rows)
    assert true_positives >= 0.95 * sum(labels[row.doc_id] for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows) > 0
