"""Perplexity-based quality filtering, using a model trained on trusted text and per-language thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, lit, struct

from reportloom.functions.common import column
from reportloom.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from reportloom.llm.rows import (
    doc_id_column,
    sample_labels,
    broadcast_if_small,
    stored,
    doc_text_column,
    with_texts,
)

MAX_TRUSTED = 3_000
KEEP_QUANTILE = 0.9

# Thresholds lie on log-perplexity bin edges, 0.1% apart. Per-bin document counts are exact at any corpus size.
_STEPS_PER_NAT = 1000


def train_on_labelled(
    documents: DataFrame,
    labels: DataFrame,
    max_trusted: int = MAX_TRUSTED,
    order: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> KneserNeyModel:
    """Train a Kneser-Ney model on the documents selected by :func:`sample_trusted_ids`."""
    sample = sample_trusted_ids(documents, labels, max_trusted, id_col, label_col)
    return train_kneser_ney(with_texts(sample, documents, id_col, text_col), order)


def sample_trusted_ids(
    documents: DataFrame,
    labels: DataFrame,
    max_trusted: int = MAX_TRUSTED,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Return a deterministic sample of up to ``max_trusted`` ``doc_id`` values whose non-null labels are all 1."""
    min_labels = labels.groupBy(doc_id_column(id_col)).agg(
        F.min(column(label_col).cast("int")).alias("label")
    )
    return sample_labels(
        min_labels.where(col("label") == 1).select("doc_id"),
        documents,
        max_trusted,
        id_col,
    )


def classify_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    keep_quantile: float = KEEP_QUANTILE,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    trained_ids: DataFrame | None = None,
) -> DataFrame:
    """Score documents by perplexity and flag those that pass their language's threshold.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold``, ``kept`` and ``trained`` per document.
    The threshold is the ``keep_quantile`` of the language's perplexities, rounded up by at most 0.1%. Documents at or
    below it are kept, so ties get the same result. Null is treated as its own language.

    Training documents have much lower perplexity than unseen ones of equal quality. Documents in ``trained_ids`` are
    therefore flagged and excluded from the quantile, unless their language has no other documents.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    texts = documents.select(
        doc_id_column(id_col),
        column(lang_col).cast("string").alias("lang"),
        doc_text_column(text_col),
    )
    log_perplexity = -col("log_prob") / col("n_tokens")
    # Wrap the language in a struct to make the join key null-safe.
    score_columns = {
        "perplexity": exp(log_perplexity),
        "step": ceil(log_perplexity * _STEPS_PER_NAT),
        "language": struct("lang"),
    }
    training_flags = (texts.limit(0) if trained_ids is None else trained_ids).select(
        "doc_id", lit(True).alias("trained")
    )
    flagged = model.log_probabilities(texts).join(
        broadcast_if_small(stored(training_flags.distinct())), "doc_id", "left"
    )
    scored = stored(flagged.fillna({"trained": False}).withColumns(score_columns))

    language_window = Window.partitionBy("language")
    cumulative_fraction = F.sum("count").over(language_window.orderBy("step")) / F.sum(
        "count"
    ).over(language_window)
    counts = scored.groupBy("language", "step", "trained").count()
    histogram = counts.withColumn(
        "only_trained", F.min("trained").over(language_window)
    ).where("trained = only_trained")
    upper_bins = histogram.withColumn("share", cumulative_fraction).where(
        col("share") >= keep_quantile
    )
    thresholds = stored(
        upper_bins.groupBy("language").agg(F.min("step").alias("limit"))
    )
    return scored.join(thresholds, "language").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        exp(col("limit") / _STEPS_PER_NAT).alias("threshold"),
        (col("step") <= col("limit")).alias("kept"),
        "trained",
    )
