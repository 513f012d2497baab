"""Jobs that run each operator on a full table in a data directory, using the project's standard settings.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id, quality, toxic),
``embeddings.parquet`` (vec_id, embedding, label) and ``benchmark.parquet`` (item_id, text).
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, sha2, size

from reportloom.llm import bpe, fill_in_middle, quality, toxicity
from reportloom.llm.decontamination import find_contamination
from reportloom.llm.embedding_dedup import embedding_near_duplicates
from reportloom.llm.exact_dedup import exact_duplicates
from reportloom.llm.lm_scoring import score_documents, train_bloom_model
from reportloom.llm.minhash import near_duplicates
from reportloom.llm.mixing import mix_sources
from reportloom.llm.rows import doc_text_column
from reportloom.llm.sharding import assign_shards, size_in_bytes
from reportloom.llm.substring_dedup import remove_repeated_passages
from reportloom.llm.toxicity_model import ToxicityModel
from reportloom.llm.vector_codes import compress_vectors
from reportloom.session import configure
from reportloom.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_50k.json"

# Documents are assigned to folds by the CRC-32 of their id. This fold is excluded from training for evaluation.
_HELD_OUT_FOLD = 2
_TOXICITY_FOLDS = 4
_LANGUAGE_MODEL_FOLDS = 7


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.read_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``folder``, excluding the held-out fold."""
    labels = read_corpus_table(spark, folder, "labels").where(
        ~_is_held_out(_TOXICITY_FOLDS)
    )
    return toxicity.train_toxicity(
        read_corpus_table(spark, folder, "documents"), labels
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(documents, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's near duplicates within its label, and select one to keep per connected component."""
    return embedding_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, toxic spans and held-out flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(documents, fit_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out(_TOXICITY_FOLDS), "score", predicted, "spans"
    )


def perplexity_quality(
    spark: SparkSession, data_dir: str, max_trusted: int = quality.MAX_TRUSTED
) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on documents labelled high quality."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_on_labelled(documents, labels, max_trusted)
    return quality.classify_quality(
        documents,
        model,
        trained_ids=quality.sample_trusted_ids(documents, labels, max_trusted),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that also occur in an earlier document, and report the removed spans."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a weighted source mix uses from each document, and the target for its source."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's baseline score and log10 probability under a bigram model of the training folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = train_bloom_model(documents.where(~held_out))
    train_tokens = lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    scored = score_documents(documents, model)
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to contiguous shards of nearly equal byte size, and include a checksum of each text."""
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        size_in_bytes("text").alias("size"),
        crc32(doc_text_column("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    assignments = assign_shards(manifest, shards, col("size"), ["doc_id", "text_crc32"])
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, per-vector and per-label quantization errors, and a codebook digest."""
    compressed = compress_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return compressed.with_label_errors().select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a count and a digest of the matching item ids."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle metadata and the digests of its transformed and restored text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    digests = fill_in_middle.round_trip(
        documents, collector=fill_in_middle.Sha256Collector
    )
    return digests.withColumnsRenamed(
        {"output": "output_sha256", "restored": "restored_sha256"}
    )


def _is_held_out(num_folds: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(_HELD_OUT_FOLD)
        .alias("held_out")
    )
