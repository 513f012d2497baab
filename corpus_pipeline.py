"""Pipeline from raw documents to token ids: toxicity filtering, deduplication, source mixing and tokenization.

Each stage reads the previous stage's Parquet output from the shared directory, so executor loss never recomputes a
completed stage. Each intermediate table is deleted once the next is written. All stages but the last preserve the
input columns, including extra ones. Source mixing adds ``mix_position``; sort by it to get the training order.

Null texts are treated as empty: deduplication keeps one, and source mixing, which samples by word count, drops it.
Duplicate rows are reduced to one, though source mixing may later upsample documents. Empty input gives empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, xxhash64

from reportloom.llm import bpe
from reportloom.llm.exact_dedup import drop_exact_duplicates
from reportloom.llm.jobs import (
    SOURCE_WEIGHTS,
    fit_toxicity_model,
    load_tokenizer,
    read_corpus_table,
)
from reportloom.llm.minhash import drop_near_duplicates
from reportloom.llm.mixing import MIX_POSITION, mix_sources
from reportloom.llm.rows import run_staged_steps, doc_text_column
from reportloom.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``data_dir``."""
    return drop_toxic(docs, fit_toxicity_model(spark, data_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count, and interleave the sources."""
    return mix_sources(docs, SOURCE_WEIGHTS).whole_documents()


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, returning its mix position, ``token_ids``, token count and a round-trip check."""
    hashed_docs = docs.withColumn("text_hash", xxhash64(doc_text_column("text")))
    return bpe.round_trip(hashed_docs, load_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        *{MIX_POSITION}.intersection(docs.columns),
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (xxhash64("decoded") == col("text_hash")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("minhash_dedup", without_near_copies),
    ("source_mix", mixed),
    ("bpe", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``."""
    steps = [partial(stage, spark, data_dir=data_dir) for _, stage in STAGES]
    return run_staged_steps(read_corpus_table(spark, data_dir, "documents"), steps)
