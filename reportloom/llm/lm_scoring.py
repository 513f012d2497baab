"""Score text with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted, without pruning. The filter uses less than two bytes per n-gram, and its segments
are broadcast up to a size limit. Documents are scored in blocks. Each block probes the broadcast segments locally and
sends lookup requests (four bytes per distinct n-gram) to any remaining segments, so scores do not depend on the limit.
Unigrams are also counted exactly to provide a baseline for comparison.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    inline,
    length,
    lit,
    log10,
    octet_length,
)

from reportloom.llm import bloom
from reportloom.llm.arrays import (
    sizes_to_offsets,
    list_array_to_ragged,
    group_by_min_size,
    slice_batches,
    ragged_row_sums,
    ragged_to_list_array,
)
from reportloom.llm.rows import (
    doc_id_column,
    materialize_with_row_ids,
    scratch_space,
    stored,
    doc_text_column,
)
from reportloom.llm.token_blocks import (
    PACKED_BLOCK_SCHEMA,
    TokenBlock,
    iter_token_blocks,
)
from reportloom.llm.weight_table import (
    MAX_SLOTS,
    PARTIAL_SUMS_SCHEMA,
    WeightTable,
    partial_sums,
)
from reportloom.llm.words import BEGIN, Texts, Words, previous_token_values, ngram_keys

MAX_BROADCAST_BYTES = 128 << 20
# Each segment is built in memory. Above 6 TB of text, a task builds several sequentially (about 15 for 100 TB).
TEXT_BYTES_PER_SEGMENT = 32 << 20
MAX_TASKS = 200_000

_KEYS_PER_BATCH = 2_000_000
_SCORED_SCHEMA = f"doc_id long, n_tokens long, {PARTIAL_SUMS_SCHEMA}, score double"


@dataclass(frozen=True)
class Smoothing:
    """Interpolated n-gram smoothing on top of an add-one unigram estimate.

    Similar to Witten-Bell smoothing, but pooled over all contexts: each order is weighted by the fraction of training
    ``tokens`` whose n-gram had already been seen. ``distinct`` holds the number of distinct n-grams of each order.
    """

    tokens: int
    distinct: tuple[int, ...]

    @property
    def add_one_total(self) -> int:
        return self.tokens + self.distinct[0] + 1

    def log10_probabilities(
        self, levels: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's log10 probability, given the filter level per order and token, including markers."""
        lower_order_levels = levels[0]
        probs = (bloom.expected_counts(lower_order_levels) + 1) / self.add_one_total
        for order_levels, distinct_count in zip(levels[1:], self.distinct[1:]):
            context_levels = previous_token_values(lower_order_levels, offsets)
            # An n-gram cannot be more frequent than its sub-n-grams. Clamping removes many Bloom false positives.
            lower_order_levels = np.minimum(
                order_levels, np.minimum(lower_order_levels, context_levels)
            )
            weight = (1 - distinct_count / (self.tokens + 1)) * (context_levels > 0)
            probs += weight * (
                bloom.expected_counts(lower_order_levels)
                / np.maximum(bloom.expected_counts(context_levels), 1)
                - probs
            )
        probs[offsets[:-1]] = 1
        return ragged_row_sums(np.log10(np.minimum(probs, 1)), offsets)


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained model whose Bloom filter is stored as one (``segment``, ``words``) row per non-empty segment."""

    segments: DataFrame
    segment_count: int
    largest_segment_bytes: int
    smoothing: Smoothing
    exact_words: WeightTable


@dataclass(frozen=True)
class Scorer:
    """The model state that executors need for scoring.

    ``at_hand`` holds the bit array and offsets of the broadcast segments. ``summary`` covers the most frequent words.
    """

    at_hand: Broadcast
    segment_count: int
    smoothing: Smoothing
    summary: Broadcast

    def requests(
        self, packed_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the fingerprints to look up for each block (``row``) and non-broadcast ``segment``."""
        for row in (
            batch.slice(i, 1) for batch in packed_batches for i in range(len(batch))
        ):
            keys = np.sort(pd.unique(self._ngrams(TokenBlock.unpacked(row)).ravel()))
            remote_keys = keys[self._count_at_hand(keys) :]
            segment_ids, offsets = _group_keys_by_segment(
                remote_keys, self.segment_count
            )
            fingerprints = (
                Texts(
                    bloom.compute_fingerprints(remote_keys).view(np.uint8), 4 * offsets
                )
                .to_arrow()
                .cast(pa.binary())
            )
            yield pa.record_batch(
                {
                    "segment": segment_ids,
                    "row": pa.repeat(row["row"][0], len(fingerprints)),
                    "data": fingerprints,
                }
            )

    def scores(self, block: TokenBlock, remote_levels: bytes = b"") -> pa.RecordBatch:
        """Score a block's documents. ``remote_levels`` holds the responses to its lookup requests, in segment order."""
        ngrams = self._ngrams(block)
        key_indices, keys = pd.factorize(ngrams.ravel(), sort=True)
        local_levels = bloom.read_levels(
            *self.at_hand.value, keys[: self._count_at_hand(keys)], self.segment_count
        )
        levels = np.concatenate([local_levels, np.frombuffer(remote_levels, np.int8)])[
            key_indices
        ].reshape(ngrams.shape)
        unigram_stats = {"n_tokens": np.diff(block.bounds) - 1} | partial_sums(
            self.summary.value, block.tokens, block.bounds
        )
        score = self.smoothing.log10_probabilities(levels, block.bounds)
        return pa.record_batch(
            {"doc_id": block.doc_ids, **unigram_stats, "score": score}
        )

    def _ngrams(self, block: TokenBlock) -> np.ndarray:
        return ngram_keys(block.tokens, block.bounds, len(self.smoothing.distinct))

    def _count_at_hand(self, sorted_keys: np.ndarray) -> int:
        _, offsets = self.at_hand.value
        return bloom.get_segment_indices(sorted_keys, self.segment_count).searchsorted(
            len(offsets) - 1
        )


def train_bloom_model(
    training_df: DataFrame,
    order: int = 2,
    text_col: str = "text",
    text_bytes_per_segment: int = TEXT_BYTES_PER_SEGMENT,
    max_slots: int = MAX_SLOTS,
) -> BloomLanguageModel:
    """Train a model by counting the n-grams up to ``order`` in every row, including duplicate rows.

    A model trained on an empty DataFrame scores every text as 0.
    """
    texts_df = training_df.select(doc_text_column(text_col))
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    segment_count = math.ceil(text_bytes / text_bytes_per_segment)
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_ngrams, order=order, segments=segment_count),
        "segment int, n long, keys array<long>, counts array<int>",
    )

    def build_segment(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_segment(key[0].as_py(), batches, order)

    schema = "segment int, words binary, distinct array<long>, keys array<long>, counts array<long>"
    segments_df = stored(
        _repartition_by_segment(partial_counts_df, segment_count)
        .groupBy("segment")
        .applyInArrow(build_segment, schema)
    )

    token_count = aggregate(
        "counts", lit(0).cast("long"), lambda total, count: total + count
    )
    totals_df = segments_df.agg(
        F.max(length("words")),
        F.sum(token_count),
        *(F.sum(col("distinct")[n]) for n in range(order)),
    )
    largest_segment_bytes, token_count, *distinct_counts = (
        total or 0 for total in totals_df.first()
    )
    unigram_counts_df = segments_df.select(inline(arrays_zip("keys", "counts"))).toDF(
        "key", "heat"
    )
    unigram_weights = WeightTable.of(
        unigram_counts_df.withColumn("weight", log10(col("heat") + 1)), max_slots
    )
    smoothing = Smoothing(token_count, tuple(distinct_counts))
    return BloomLanguageModel(
        segments_df.select("segment", "words"),
        segment_count,
        largest_segment_bytes,
        smoothing,
        unigram_weights,
    )


def score_documents(
    documents: DataFrame,
    model: BloomLanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

    Tokens are the ASCII-lowercased words plus an end marker, so even an empty text has one token. ``n_known`` counts
    the tokens that occur in the training data. Both scores are log10 probabilities of the whole text: ``base_score``
    is the add-one estimate from exact unigram counts, and ``score`` comes from the n-gram model.
    """
    broadcast_count = min(
        max_broadcast_bytes // max(model.largest_segment_bytes, 1), model.segment_count
    )
    segments_broadcast = _broadcast_segments(model.segments, broadcast_count)
    scorer = Scorer(
        segments_broadcast,
        model.segment_count,
        model.smoothing,
        model.exact_words.summary,
    )
    texts_df = documents.select(doc_id_column(id_col), doc_text_column(text_col))
    if broadcast_count == model.segment_count:
        partial_scores_df = materialize_with_row_ids(
            texts_df.mapInArrow(
                lambda batches: map(scorer.scores, iter_token_blocks(batches)),
                _SCORED_SCHEMA,
            )
        )
    else:
        partial_scores_df = _score_with_remote_lookups(
            texts_df, scorer, model.segments.where(col("segment") >= broadcast_count)
        )
    scored_df = model.exact_words.completed(partial_scores_df)
    base_score = col("weight") - col("n_tokens") * math.log10(
        model.smoothing.add_one_total
    )
    return scored_df.select(
        "doc_id",
        "n_tokens",
        col("hits").alias("n_known"),
        base_score.alias("base_score"),
        "score",
    )


def _repartition_by_segment(df: DataFrame, segments: int) -> DataFrame:
    """Assign segments to partitions round-robin, since hash partitioning would distribute them unevenly."""
    return df.repartitionById(min(segments, MAX_TASKS), "segment")


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, segments: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts in chunks of millions of keys, with one row per chunk, segment and order."""
    token_ngrams = (
        ngram_keys(*Words.of(batch["text"]).marked(), order).T
        for batch in slice_batches(batches)
    )
    for parts in group_by_min_size(token_ngrams, _KEYS_PER_BATCH):
        for n in range(order):
            keys, counts = np.unique(
                np.concatenate([part[:, n] for part in parts]), return_counts=True
            )
            segment_ids, offsets = _group_keys_by_segment(keys, segments)
            list_columns = {
                "keys": ragged_to_list_array(keys, offsets),
                "counts": ragged_to_list_array(counts.astype(np.int32), offsets),
            }
            yield pa.record_batch(
                {
                    "segment": segment_ids,
                    "n": np.full(len(segment_ids), n),
                    **list_columns,
                }
            )


def _group_keys_by_segment(
    sorted_keys: np.ndarray, segments: int
) -> tuple[np.ndarray, np.ndarray]:
    segment_ids = bloom.get_segment_indices(sorted_keys, segments)
    starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    return segment_ids[starts].astype(np.int32), np.append(starts, len(segment_ids))


def _build_segment(
    segment_id: int, batches: Iterable[pa.RecordBatch], order: int
) -> pa.RecordBatch:
    counts_by_order = [(np.empty(0, np.int64), np.empty(0, np.int64))] * order
    for chunk in map(
        pa.Table.from_batches,
        group_by_min_size(batches, 12 * _KEYS_PER_BATCH, attrgetter("nbytes")),
    ):
        for n, (keys, counts) in enumerate(counts_by_order):
            order_rows = chunk.filter(np.asarray(chunk["n"]) == n)
            key_indices, keys = pd.factorize(
                np.concatenate([keys, list_array_to_ragged(order_rows["keys"])[0]])
            )
            merged_counts = np.bincount(
                key_indices,
                np.concatenate([counts, list_array_to_ragged(order_rows["counts"])[0]]),
            )
            counts_by_order[n] = keys, merged_counts.astype(np.int64)

    all_keys, all_counts = map(np.concatenate, zip(*counts_by_order))
    filter_words = bloom.build_segment(all_keys.view(np.uint64), all_counts)
    # Begin-of-text markers provide context but do not count as tokens.
    begin_keys = ngram_keys(np.array([BEGIN], np.uint64), np.array([0, 1]), order).view(
        np.int64
    )
    token_masks = [
        keys != begin_key for (keys, _), begin_key in zip(counts_by_order, begin_keys)
    ]
    unigram_keys, unigram_counts = (
        values[token_masks[0]] for values in counts_by_order[0]
    )
    distinct_counts = np.array([mask.sum() for mask in token_masks])
    list_columns = {
        "distinct": distinct_counts,
        "keys": unigram_keys,
        "counts": unigram_counts,
    }
    row = {
        "segment": np.array([segment_id], np.int32),
        "words": [filter_words.tobytes()],
    }
    return pa.record_batch(
        row
        | {
            name: ragged_to_list_array(values, [0, len(values)])
            for name, values in list_columns.items()
        }
    )


def _broadcast_segments(segments: DataFrame, count: int) -> Broadcast:
    """Broadcast the first ``count`` segments, fetching one partition at a time to avoid a second copy on the driver."""
    selected_df = segments.where(col("segment") < count)
    sizes = np.zeros(count, np.int64)
    for segment_id, size_bytes in selected_df.select(
        "segment", length("words")
    ).collect():
        sizes[segment_id] = size_bytes // 8
    offsets = sizes_to_offsets(sizes)
    filter_words = np.empty(offsets[-1], np.uint64)
    for segment_id, data in selected_df.toLocalIterator():
        filter_words[offsets[segment_id] : offsets[segment_id + 1]] = np.frombuffer(
            data, np.uint64
        )
    return segments.sparkSession.sparkContext.broadcast((filter_words, offsets))


def _score_with_remote_lookups(
    texts_df: DataFrame, scorer: Scorer, remote_segments_df: DataFrame
) -> DataFrame:
    """Materialize packed token blocks, look up their n-grams in the non-broadcast segments, and score them."""

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        levels = b"".join(responses.sort_by("segment")["levels"].to_pylist())
        return pa.table(scorer.scores(TokenBlock.unpacked(block), levels))

    with scratch_space(texts_df.sparkSession) as materialize:
        blocks_df = materialize_with_row_ids(
            texts_df.mapInArrow(
                lambda batches: map(TokenBlock.packed, iter_token_blocks(batches)),
                PACKED_BLOCK_SCHEMA,
            ),
            materialize,
        )
        requests_df = blocks_df.mapInArrow(
            scorer.requests, "segment int, row long, data binary"
        )
        combined_df = requests_df.union(
            remote_segments_df.select("segment", lit(None).cast("long"), "words")
        )
        sorted_df = _repartition_by_segment(
            combined_df, scorer.segment_count
        ).sortWithinPartitions("segment", "row")
        responses_df = sorted_df.mapInArrow(
            _serve_lookup_requests, "segment int, row long, levels binary"
        )
        return materialize_with_row_ids(
            blocks_df.groupBy("row")
            .cogroup(responses_df.groupBy("row"))
            .applyInArrow(score_block, _SCORED_SCHEMA)
        )


def _serve_lookup_requests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the filter levels for each request. A segment's data row (null ``row``) must precede its requests."""
    current_segment: dict[int, np.ndarray] = {}
    for batch in batches:
        levels = []
        for segment_id, block_id, data in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if block_id is None:
                current_segment = {segment_id: np.frombuffer(data, np.uint64)}
            else:
                filter_words = current_segment.get(segment_id, np.empty(0, np.uint64))
                fingerprints = np.frombuffer(data, np.uint32)
                levels.append(
                    bloom.read_levels(
                        filter_words,
                        np.array([0, len(filter_words)]),
                        fingerprints.astype(np.uint64),
                    ).tobytes()
                )
        yield batch.drop_columns("data").drop_null().append_column(
            "levels", pa.array(levels, pa.binary())
        )
