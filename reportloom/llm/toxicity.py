"""Detect toxic spans and documents with a linear-chain conditional random field (CRF).

The CRF is trained on a bounded sample of labelled texts. Inference is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    explode,
    greatest,
    ifnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from reportloom.functions.common import column
from reportloom.llm.arrays import iter_text_slices
from reportloom.llm.rows import (
    doc_id_column,
    sample_labels,
    stored,
    doc_text_column,
    with_texts,
)
from reportloom.llm.toxicity_model import MODEL_SCHEMA, Span, ToxicityModel

THRESHOLD = 0.3
MAX_TOXIC = 1_000
MAX_CLEAN = 2_500
MAX_SAMPLE_BYTES = 12 << 20
CHUNK_CHARS = 1 << 18

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC,
    max_clean: int = MAX_CLEAN,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    spans_col: str | None = None,
    piece_chars: int = CHUNK_CHARS,
) -> ToxicityModel:
    """Train a text-only model on a deterministic sample of labelled documents, subject to all three ``max_*`` limits.

    Token labels come from ``spans_col``, which lists the ``start`` and ``end`` character offsets of toxic spans. If it
    is omitted, they are inferred from the words and stems that distinguish toxic documents. Null labels are ignored,
    and conflicting labels resolve to toxic. With no toxic examples, the model flags nothing as toxic.

    Labelled texts are excluded only by the three limits, never for their length or similarity to another text. Texts
    are split into chunks of ``piece_chars``. If they exceed ``max_sample_bytes``, chunks are selected round-robin
    across texts, starting with each text's chunks that contain toxic spans. Content that a near-duplicate shares with
    an earlier text of the same label is counted only once when identifying toxic words; unique content still counts.
    """
    spans = column(spans_col) if spans_col else lit(None)
    label = struct(
        (column(label_col).cast("int") == 1).alias("toxic"),
        spans.cast(_SPANS_TYPE).alias("spans"),
    )
    doc_labels = (
        labels.where(column(label_col).isNotNull())
        .groupBy(doc_id_column(id_col))
        .agg(F.max(label).alias("label"))
    )
    doc_labels = stored(doc_labels.select("doc_id", "label.*"))
    toxic_sample = sample_labels(
        doc_labels.where("toxic"), documents, max_toxic, id_col
    )
    clean_sample = sample_labels(
        doc_labels.where(~col("toxic")), documents, max_clean, id_col
    )
    chunks = _split_into_chunks(
        with_texts(toxic_sample.union(clean_sample), documents, id_col, text_col),
        piece_chars,
    )
    toxic_share = doc_labels.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    fit = partial(_fit, toxic_share=toxic_share, has_spans=bool(spans_col))
    model_table = (
        _limit_to_byte_budget(stored(chunks), max_sample_bytes)
        .repartition(1)
        .mapInArrow(fit, MODEL_SCHEMA)
        .toArrow()
    )
    return ToxicityModel.from_row(model_table if len(model_table) else next(fit([])))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the toxicity probability as ``score``, and the toxic ``spans`` for each document.

    Spans are zero-based, end-exclusive character offsets. Empty and null texts are scored as clean.
    """
    return documents.select(
        doc_id_column(id_col), _predict_toxicity(model, text_col).alias("tagged")
    ).select("doc_id", "tagged.*")


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score below ``threshold``, with all columns unchanged."""
    return documents.where(_predict_toxicity(model, text_col)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel, text_col: str) -> Column:
    @arrow_udf(f"score double, spans {_SPANS_TYPE}")
    def tag(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.tag(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return tag(make_valid_utf8(doc_text_column(text_col)))


def _split_into_chunks(sample: DataFrame, piece_chars: int) -> DataFrame:
    """Split texts into chunks, each with its ``start`` offset, overlapping ``spans`` and sampling rank (``turn``)."""
    start = col("start")
    sample_hash = xxhash64("text", "doc_id").alias("lot")
    starts = sequence(lit(0), greatest(length("text") - 1, lit(0)), lit(piece_chars))
    exploded = sample.withColumn("text", make_valid_utf8("text")).select(
        "*", sample_hash, explode(starts).alias("start")
    )
    spans = F.filter(
        "spans",
        lambda span: (span["start"] < start + piece_chars) & (span["end"] > start),
    )
    chunks = exploded.withColumns(
        {
            "text": substring("text", start + 1, piece_chars),
            "spans": ifnull(spans, array()),
        }
    )
    priority_window = Window.partitionBy("doc_id").orderBy(
        size("spans") == 0, xxhash64("lot", start)
    )
    return chunks.withColumn("turn", row_number().over(priority_window))


def _limit_to_byte_budget(chunks: DataFrame, max_bytes: int) -> DataFrame:
    """Limit materialized chunks to ``max_bytes``, selecting by sampling rank and then by deterministic hash."""
    sizes = sorted(
        chunks.select("turn", "lot", octet_length("text").alias("size")).collect()
    )
    num_within_budget = np.cumsum([row.size for row in sizes]).searchsorted(
        max_bytes, "right"
    )
    if num_within_budget == len(sizes):
        return chunks
    cutoff_rank, cutoff_hash, _ = sizes[num_within_budget]
    return chunks.where(
        (col("turn") < cutoff_rank)
        | ((col("turn") == cutoff_rank) & (col("lot") < cutoff_hash))
    )


def _fit(
    batches: Iterable[pa.RecordBatch], toxic_share: float, has_spans: bool
) -> Iterator[pa.RecordBatch]:
    """Fit a model to the sampled chunks. Runs on an executor because it needs about 30 times their size in memory."""
    chunks = sorted(
        (chunk for batch in batches for chunk in batch.to_pylist()),
        key=itemgetter("lot", "start"),
    )
    sample = [
        _merge_chunks(list(doc_chunks))
        for _, doc_chunks in groupby(chunks, itemgetter("doc_id"))
    ]
    texts, is_toxic, spans = zip(*sample) if sample else ((), (), ())
    # The minority class is overrepresented. Class weights restore the label distribution so scores are probabilities.
    classes = np.array(is_toxic, int)
    class_weights = (
        np.array([1 - toxic_share, toxic_share])
        * len(sample)
        / np.bincount(classes, minlength=2).clip(1)
    )
    labelled_spans = spans if has_spans else None
    yield ToxicityModel.fit(
        pa.array(texts, pa.string()),
        classes == 1,
        class_weights[classes],
        labelled_spans,
    ).to_row()


def _merge_chunks(chunks: list[dict]) -> tuple[str, bool, list[Span]]:
    """Concatenate a document's sampled chunks and return the text, its label and the remapped toxic spans."""
    text, spans = "", []
    for chunk in chunks:
        chunk_start, shift = len(text), len(text) - chunk["start"]
        text += chunk["text"]
        spans += [
            (
                max(span["start"] + shift, chunk_start),
                min(span["end"] + shift, len(text)),
            )
            for span in chunk["spans"]
        ]
    return text, chunks[0]["toxic"], spans
