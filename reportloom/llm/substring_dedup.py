"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends at any word whose hash is a local minimum. Boundaries
depend only on nearby content, so a passage is chunked the same way at any position, and an insertion affects only the
surrounding chunks. Unlike testing the hash against a mask, this needs no minimum chunk length to keep sizes even,
so boundaries resynchronize quickly.

Five-word chunks repeat by chance, so each chunk is hashed together with enough following chunks to form a *passage*
long enough to remove. Every removed passage therefore has an earlier contiguous occurrence. Occasionally a duplicate
has too few words in complete chunks to form one. Its own content reveals this, so it is also hashed as a whole.

The first pass shuffles only digests and ids to find each document's duplicate digests. The second re-chunks those
documents to locate the spans. Offsets are never shuffled, and texts without duplicates bypass the shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    rank,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from reportloom.llm.arrays import (
    sizes_to_offsets,
    list_array_to_ragged,
    group_by_min_size,
    slice_batches,
    offsets_to_row_indices,
    mix64,
    ragged_to_list_array,
)
from reportloom.llm.rows import doc_id_column, stored, doc_text_column
from reportloom.llm.sieve import Sieve
from reportloom.llm.words import Texts

MIN_WORDS = 30

# The rolling window size equals the hash width in bits, since each new byte shifts the hash by one bit.
_WINDOW_BYTES = 16
_GEAR_TABLE = mix64(np.arange(256, dtype=np.int64)).astype(np.uint16)
# A boundary must have the minimum hash within this many words on each side, giving five-word chunks on average.
_RADIUS = 2
# To handle scripts without spaces, longer runs are split into one word per character.
_LONGEST_WORD_BYTES = 64
# A duplicate that exceeds min_words by this many words is always detected.
_MAX_UNALIGNED_WORDS = 20
_DIGEST_BATCH_SIZE = 1_000_000
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Chunks:
    """The text index, byte offsets and word count of each chunk or run of chunks."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def __add__(self, other: "Chunks") -> "Chunks":
        return Chunks(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )

    def digests(self, texts: Texts) -> np.ndarray:
        chunk_bytes = map(
            texts.data.tobytes().__getitem__,
            map(slice, self.starts.tolist(), self.ends.tolist()),
        )
        return np.fromiter(
            map(xxh3_64_intdigest, chunk_bytes), np.uint64, len(self.starts)
        ).view(np.int64)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the removed ``spans`` and ``removed_chars`` for each document.

    A word is removed only as part of at least ``min_words`` words that occur byte for byte in a document with a smaller
    id or earlier in the same one. The edges of a duplicate, about ten words in total, fall into non-matching chunks and
    are kept. However, a duplicate of ``min_words + 20`` words (50 by default) always loses at least ``min_words``.
    Spans are zero-based, end-exclusive character offsets.

    Null ids sort last, and ties on id are broken by a hash of the text. Rows that tie on both get the same result.
    """
    texts = _add_text_key(
        documents.select(
            doc_id_column(id_col),
            make_valid_utf8(doc_text_column(text_col)).alias("text"),
        )
    )
    duplicates = stored(_find_duplicate_digests(texts, min_words))
    key_filter = Sieve.of(duplicates, "key")
    candidates = (
        key_filter.possible(texts)
        .join(duplicates, "key", "left")
        .select("key.doc_id", "text", "digests")
    )
    deduplicated = candidates.mapInArrow(
        partial(_remove_duplicate_spans, min_words=min_words),
        f"doc_id long, text string, spans {_SPANS_TYPE}",
    )
    unchanged = key_filter.ruled_out(texts).select(
        "key.doc_id", "text", array().cast(_SPANS_TYPE)
    )
    removed_chars = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return deduplicated.union(unchanged).withColumn("removed_chars", removed_chars)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, vectorized by doubling the window each iteration."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << np.uint16(window_size)
        window_size *= 2
    return hashes


def split_into_chunks(texts: Texts) -> Chunks:
    """Chunk each text from its start to the end of its last word. Chunks include their leading whitespace."""
    _, ends = _word_offsets(texts)
    text_indices = np.repeat(
        np.arange(len(texts.bounds) - 1),
        np.diff(ends.searchsorted(texts.bounds, "right")),
    )
    # Near the start of a text, the high bits still depend on bytes from the previous text.
    carryover_bits = np.maximum(
        _WINDOW_BYTES - (ends - texts.bounds[text_indices]), 0
    ).astype(np.uint16)
    hashes = gear_hashes(texts.data)[ends - 1] << carryover_bits

    is_boundary = np.ones(len(ends), bool)
    for step in range(1, _RADIUS + 1):
        crosses_texts = text_indices[step:] != text_indices[:-step]
        is_boundary[step:] &= crosses_texts | (hashes[step:] <= hashes[:-step])
        is_boundary[:-step] &= crosses_texts | (hashes[:-step] <= hashes[step:])
    boundaries = np.flatnonzero(is_boundary | (np.diff(text_indices, append=-1) != 0))

    text_indices = text_indices[boundaries]
    ends = ends[boundaries]
    has_previous_chunk = np.diff(text_indices, prepend=-1) == 0
    starts = np.where(has_previous_chunk, np.roll(ends, 1), texts.bounds[text_indices])
    return Chunks(text_indices, starts, ends, np.diff(boundaries, prepend=-1))


def extract_passages(texts: Texts, min_words: int) -> Chunks:
    """Return all candidate passages for deduplication by digest."""
    chunks = split_into_chunks(texts)
    return _min_chunk_windows(chunks, min_words) + _unaligned_passages(
        texts, chunks, min_words
    )


def _min_chunk_windows(chunks: Chunks, min_words: int) -> Chunks:
    """Return the shortest chunk windows with ``min_words`` words that start at each chunk or end each text."""
    word_ends = np.cumsum(chunks.words)
    word_starts = word_ends - chunks.words
    tail_chunks = np.flatnonzero(np.diff(chunks.owners, append=-1))
    forward_ends = word_ends.searchsorted(word_starts + min_words)
    tail_starts = (
        word_starts.searchsorted(word_ends[tail_chunks] - min_words, "right") - 1
    )
    is_new = forward_ends[tail_starts] != tail_chunks
    first_chunks = np.append(np.arange(len(forward_ends)), tail_starts[is_new])
    last_chunks = np.append(forward_ends, tail_chunks[is_new])
    is_valid = (
        (first_chunks >= 0)
        & (last_chunks < len(word_ends))
        & (chunks.owners[first_chunks] == chunks.owners.take(last_chunks, mode="clip"))
    )
    first_chunks = first_chunks[is_valid]
    last_chunks = last_chunks[is_valid]
    return Chunks(
        chunks.owners[first_chunks],
        chunks.starts[first_chunks],
        chunks.ends[last_chunks],
        word_ends[last_chunks] - word_starts[first_chunks],
    )


def _unaligned_passages(texts: Texts, chunks: Chunks, min_words: int) -> Chunks:
    """Return passages that must be detected but have fewer than ``min_words`` words in context-independent chunks."""
    starts, ends = _word_offsets(texts)
    length = min_words + _MAX_UNALIGNED_WORDS
    text_indices = np.repeat(chunks.owners, chunks.words)
    first_words = np.flatnonzero(
        text_indices[length - 1 :] == text_indices[: 1 - length]
    )
    last_words = first_words + length - 1
    boundaries = np.cumsum(chunks.words) - 1
    # A boundary is stable if every hash compared to choose it depends only on bytes within the passage.
    stable_starts = ends.searchsorted(starts[first_words] + _WINDOW_BYTES) + _RADIUS
    first_boundaries = boundaries.take(
        boundaries.searchsorted(stable_starts), mode="clip"
    )
    last_boundaries = boundaries.take(
        boundaries.searchsorted(last_words - _RADIUS, "right") - 1, mode="clip"
    )

    first_words = first_words[last_boundaries - first_boundaries < min_words]
    return Chunks(
        text_indices[first_words],
        starts[first_words],
        ends[first_words + length - 1],
        np.full(len(first_words), length),
    )


def _word_offsets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    starts, ends = texts.runs(~texts.is_space())
    is_too_long = ends - starts > _LONGEST_WORD_BYTES
    if not is_too_long.any():
        return starts, ends
    deltas = np.zeros(len(texts.data) + 1, np.int8)
    deltas[starts[is_too_long] + 1], deltas[ends[is_too_long]] = 1, -1
    in_long_word = np.cumsum(deltas[:-1], dtype=np.int8) > 0
    split_offsets = np.flatnonzero(in_long_word & (texts.data >= 0xC0))
    return np.sort(np.concatenate([starts, split_offsets])), np.sort(
        np.concatenate([ends, split_offsets])
    )


def _add_text_key(texts: DataFrame) -> DataFrame:
    """Return ``key`` and ``text``. Only duplicate ids need the text hash as a tiebreaker, which widens digest rows."""
    duplicate_ids = stored(texts.groupBy("doc_id").count().where(col("count") > 1))
    tiebreaker = when(col("may_be_shared"), xxhash64("text")).otherwise(0).alias("tie")
    flagged = Sieve.of(duplicate_ids, "doc_id").marked(texts, "may_be_shared")
    return flagged.select(struct("doc_id", tiebreaker).alias("key"), "text")


def _find_duplicate_digests(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the ``key`` of each text with duplicate passages, and the ``digests`` it shares with earlier texts."""
    schema = "doc_id long, tie long, digest long, in_earlier_text boolean, in_same_text boolean"
    digests = texts.select("key.*", "text").mapInArrow(
        partial(_digest_rows, min_words=min_words), schema
    )
    # Rows that a task has already matched to an earlier text need no ranking, so salt them to avoid skew.
    salt = when(col("in_earlier_text"), F.hash("doc_id", "tie")).otherwise(0)
    digest_window = Window.partitionBy("digest", salt).orderBy(
        asc_nulls_last("doc_id"), "tie"
    )
    ranked = digests.withColumn(
        "in_earlier_text", col("in_earlier_text") | (rank().over(digest_window) > 1)
    )
    duplicate_digests = collect_set(when(col("in_earlier_text"), col("digest"))).alias(
        "digests"
    )
    return (
        ranked.where("in_earlier_text OR in_same_text")
        .groupBy(struct("doc_id", "tie").alias("key"))
        .agg(duplicate_digests)
    )


def _digest_rows(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text and distinct digest, flagging duplicates within batches of about a million digests.

    However frequent a passage is, each batch sends only one row to the task that ranks its occurrences.
    """

    def compute_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts.of(batch["text"])
        passages = extract_passages(texts, min_words)
        digests = passages.digests(texts)
        scoped_digests = pd.Index(_text_scoped_digests(digests, passages.owners))
        rows = (
            batch.drop_columns("text")
            .take(passages.owners)
            .append_column("digest", pa.array(digests))
        )
        flagged = rows.append_column(
            "in_same_text", pa.array(scoped_digests.duplicated(keep=False))
        )
        return flagged.filter(~scoped_digests.duplicated())

    for digest_batch in map(
        pa.concat_batches,
        group_by_min_size(
            map(compute_digests, slice_batches(batches)), _DIGEST_BATCH_SIZE
        ),
    ):
        digest_batch = digest_batch.sort_by(
            [("doc_id", "ascending"), ("tie", "ascending")]
        )
        key = np.stack(
            [
                digest_batch["doc_id"].fill_null(0),
                digest_batch["doc_id"].is_null().cast(pa.int64()),
                digest_batch["tie"],
            ]
        )
        digest_codes = pd.factorize(np.asarray(digest_batch["digest"]))[0]
        first_rows = np.flatnonzero(
            np.diff(np.maximum.accumulate(digest_codes), prepend=-1)
        )
        yield digest_batch.add_column(
            3,
            "in_earlier_text",
            pa.array((key != key[:, first_rows[digest_codes]]).any(axis=0)),
        )


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Remove passages that match the row's ``digests`` or occur earlier in the same text."""
    for batch in slice_batches(batches):
        texts = Texts.of(batch["text"])
        passages = extract_passages(texts, min_words)
        scoped_digests = pd.Index(
            _text_scoped_digests(passages.digests(texts), passages.owners)
        )
        duplicate_digests, digest_offsets = list_array_to_ragged(
            pc.fill_null(batch["digests"], [])
        )
        is_duplicate = scoped_digests.isin(
            _text_scoped_digests(
                duplicate_digests, offsets_to_row_indices(digest_offsets)
            )
        )
        sort_order = passages.starts.argsort(kind="stable")
        is_duplicate[sort_order] |= scoped_digests[sort_order].duplicated()

        start_counts, end_counts = (
            np.bincount(offsets[is_duplicate], minlength=len(texts.data) + 1)
            for offsets in (passages.starts, passages.ends)
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        starts, ends = texts.runs(is_removed)
        span_offsets = starts.searchsorted(texts.bounds)
        spans = texts.in_characters(
            np.stack([starts, ends]), offsets_to_row_indices(span_offsets)
        )
        deduplicated = Texts(
            texts.data[~is_removed],
            texts.bounds - sizes_to_offsets(ends - starts)[span_offsets],
        )
        spans = ragged_to_list_array(
            pa.StructArray.from_arrays(list(spans), ["start", "end"]), span_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": deduplicated.to_arrow().cast(pa.string()),
                "spans": spans,
            }
        )


def _text_scoped_digests(digests: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Combine each digest with its text index, so keys match only for the same digest in the same text."""
    return digests ^ mix64(text_indices).view(np.int64)
