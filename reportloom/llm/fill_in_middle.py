"""Fill-in-the-middle (FIM) training texts (Bavarian et al., 2022), assembled with a secondary sort.

Each text is split into chunks of a bounded number of units, keyed by document and output position. The shuffle
partitions by document and sorts by position, so a task receives each output as a stream of chunks and can hash it
without holding the full output in memory. To restore a text, that stream is scanned for the sentinels, and the
chunks between them are rekeyed by their original position and sorted again.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import Protocol

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from reportloom.functions.common import column
from reportloom.llm.rows import doc_id_column, doc_text_column

PREFIX, MIDDLE, SUFFIX = range(3)
# Segment order for each FIM format. Each segment is preceded by its sentinel.
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_METADATA_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long"
)
# A document's metadata is shuffled as an extra chunk that sorts before its text.
_METADATA_POSITION = (-1, 0)
_CHARACTERS_PER_CHUNK = 1 << 14
_TEXT_BYTES_PER_PARTITION = 64 << 20
# Approximate memory overhead of a document's keys, metadata and sentinels in a task.
_BYTES_PER_DOCUMENT = 1000

# (partition key, row id, position). The partition key is independent of row order, so a retried task sends each row
# to the same partition. The row id only distinguishes rows within a partition.
SortKey = tuple[int, int, tuple[int, int]]
Chunk = tuple[SortKey, str | tuple]


class Collector(Protocol):
    """Consumes a text one chunk at a time."""

    def add(self, chunk: str) -> None: ...

    def result(self) -> str: ...


class FullTextCollector:
    def __init__(self) -> None:
        self._pieces: list[str] = []

    def add(self, chunk: str) -> None:
        self._pieces.append(chunk)

    def result(self) -> str:
        return "".join(self._pieces)


class Sha256Collector:
    """Computes the SHA-256 digest of the UTF-8 encoded text, as lowercase hex."""

    def __init__(self) -> None:
        self._digest = hashlib.sha256()

    def add(self, chunk: str) -> None:
        self._digest.update(chunk.encode())

    def result(self) -> str:
        return self._digest.hexdigest()


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting settings for the FIM transformation.

    A *unit* is a run of the letters A-Z and a-z, or any other single code point. The SHA-256 of ``seed:id`` determines
    two split points at unit boundaries, whether a text is among the ``percent`` that are transformed, and whether it
    is among the ``spm_percent`` of those that use suffix-prefix-middle order. ``marks`` holds the sentinels that
    precede the prefix, the middle and the suffix.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    marks: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    units_per_piece: int = 4096

    def __post_init__(self) -> None:
        if not all(
            sentinel
            and not any(
                sentinel.endswith(sentinel[:n]) for n in range(1, len(sentinel))
            )
            for sentinel in self.marks
        ):
            raise ValueError(
                "a mark that is empty, or ends as it begins, could not be found again"
            )
        if self.units_per_piece < 1:
            raise ValueError("a piece needs at least one unit")

    def cut(
        self, partition_key: int, row_id: int, doc_id: int | None, text: str
    ) -> Iterator[Chunk]:
        """Yield a document's metadata, then its chunks in their original order, keyed by output position."""
        boundaries = find_unit_boundaries(text)
        num_units = len(boundaries) - 1
        form, middle_start, middle_end = self._draw(doc_id, text, num_units)
        lengths = (
            (
                int(boundaries[middle_start]),
                int(boundaries[middle_end] - boundaries[middle_start]),
            )
            if form in LAYOUTS
            else (None, None)
        )
        yield (partition_key, row_id, _METADATA_POSITION), (
            doc_id,
            num_units,
            form,
            *lengths,
        )

        for segment, (start_unit, end_unit) in enumerate(
            pairwise((0, middle_start, middle_end, num_units))
        ):
            position = LAYOUTS[form].index(segment) if form in LAYOUTS else segment
            if form in LAYOUTS:
                yield (partition_key, row_id, (position, 0)), self.marks[segment]
            offsets = boundaries[
                [*range(start_unit, end_unit, self.units_per_piece), end_unit]
            ].tolist()
            for chunk_index, (start, end) in enumerate(pairwise(offsets), 1):
                yield (partition_key, row_id, (position, chunk_index)), text[start:end]

    def parts_of(
        self, form: str | None, output: Iterable[str]
    ) -> Iterator[tuple[int, str]]:
        """Parse an output into ``(segment, text)`` pairs without sentinels. A sentinel may span chunk boundaries."""
        pending_segments = list(LAYOUTS.get(form, ()))
        segment = PREFIX
        buffer = ""
        for chunk in output:
            buffer += chunk
            while pending_segments and self.marks[pending_segments[0]] in buffer:
                before, _, buffer = buffer.partition(self.marks[pending_segments[0]])
                yield segment, before
                segment = pending_segments.pop(0)
            flush_length = (
                max(len(buffer) - len(self.marks[pending_segments[0]]), 0)
                if pending_segments
                else len(buffer)
            )
            yield segment, buffer[:flush_length]
            buffer = buffer[flush_length:]
        yield segment, buffer

    def _draw(
        self, doc_id: int | None, text: str, num_units: int
    ) -> tuple[str, int, int]:
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        *split_hashes, sampling_hash, layout_hash = np.frombuffer(
            digest, ">u4", 4
        ).tolist()
        if (
            not text
            or sampling_hash % 100 >= self.percent
            or any(sentinel in text for sentinel in self.marks)
        ):
            return "plain", num_units, num_units
        return "spm" if layout_hash % 100 < self.spm_percent else "psm", *sorted(
            split_hash % (num_units + 1) for split_hash in split_hashes
        )


def fill_in_middle(
    documents: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply the FIM transformation to each document.

    Returns ``doc_id``, the unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The form is "psm" or "spm", after the order of prefix, suffix and middle. A text that is not sampled, is null or
    empty, or contains a sentinel is passed through with the form "plain" and null lengths. Rows with the same id use
    the same pseudorandom values, and a null id is hashed as the empty string. Duplicate rows each get a result.
    """
    chunks = _secondary_sort(documents, config.cut, id_col, text_col)
    outputs = chunks.mapPartitions(
        partial(_assemble_documents, collector=FullTextCollector)
    )
    return documents.sparkSession.createDataFrame(
        outputs, f"{_METADATA_SCHEMA}, output string"
    )


def restore(
    outputs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    id_col: str = "doc_id",
    output_col: str = "output",
    form_col: str = "form",
) -> DataFrame:
    """Return ``doc_id`` and the original ``text`` for each row, rebuilt from only the output and its form.

    A null output is treated as empty, and a null or unknown form as "plain". A truncated output is restored from
    whatever text remains.
    """

    def key_by_original_position(
        partition_key: int,
        row_id: int,
        doc_id: int | None,
        output: str,
        form: str | None,
    ) -> Iterator[Chunk]:
        chunks = (
            output[offset : offset + _CHARACTERS_PER_CHUNK]
            for offset in range(0, len(output), _CHARACTERS_PER_CHUNK)
        )
        key = partition_key, row_id, _METADATA_POSITION
        yield key, (doc_id,)
        yield from _rekey_chunks(key, config.parts_of(form, chunks))

    chunks = _secondary_sort(
        outputs, key_by_original_position, id_col, output_col, column(form_col)
    )
    texts = chunks.mapPartitions(
        partial(_assemble_documents, collector=FullTextCollector)
    )
    return outputs.sparkSession.createDataFrame(texts, "doc_id long, text string")


def round_trip(
    documents: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    collector: Callable[[], Collector] = FullTextCollector,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the columns of :func:`fill_in_middle` plus the text ``restored`` from each output.

    Both ``output`` and ``restored`` are produced by ``collector``. A document's chunks stay in the same partition
    for the second sort, so each text crosses the network once.
    """

    def key_by_original_position(pieces: Iterable[Chunk]) -> Iterator[Chunk]:
        for key, metadata, doc_chunks in _iter_documents(pieces):
            output_collector, (_, _, form, *_) = collector(), metadata
            yield from _rekey_chunks(
                key,
                config.parts_of(form, _tee_to_collector(output_collector, doc_chunks)),
            )
            yield key, (*metadata, output_collector.result())

    output_chunks = _secondary_sort(documents, config.cut, id_col, text_col)
    rekeyed_chunks = output_chunks.mapPartitions(
        key_by_original_position, preservesPartitioning=True
    )
    restored_chunks = rekeyed_chunks.repartitionAndSortWithinPartitions(
        output_chunks.getNumPartitions(), _get_partition_key
    )
    results = restored_chunks.mapPartitions(
        partial(_assemble_documents, collector=collector)
    )
    return documents.sparkSession.createDataFrame(
        results, f"{_METADATA_SCHEMA}, output string, restored string"
    )


def find_unit_boundaries(text: str) -> np.ndarray:
    """Return the start offset of each unit and the end offset of the last one, in code points."""
    is_letter = (np.frombuffer(text.encode("utf-32-le"), np.uint32) | 0x20) - ord(
        "a"
    ) < 26
    is_boundary = np.ones(len(text) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[1:] & is_letter[:-1])
    return np.flatnonzero(is_boundary)


def _secondary_sort(
    df: DataFrame,
    chunk_fn: Callable[..., Iterator[Chunk]],
    id_col: str,
    text_col: str,
    *extra_cols: Column,
) -> RDD:
    """Split each row into chunks, partition them by document and sort them by position.

    ``chunk_fn`` receives each row's partition key, row id, document id, text and ``extra_cols``. Partitions are
    sized by text bytes rather than file size, so that each is sorted without spilling.
    """
    doc_id = doc_id_column(id_col)
    text = doc_text_column(text_col)
    total_bytes = (
        df.agg(F.sum(octet_length(text).cast("long") + _BYTES_PER_DOCUMENT)).first()[0]
        or 0
    )
    num_partitions = max(
        total_bytes // _TEXT_BYTES_PER_PARTITION + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # Salt the hash with the input partition id so that duplicate rows do not all go to one task.
    partition_key = xxhash64(doc_id, text, spark_partition_id())
    keyed_rdd = df.select(
        partition_key,
        monotonically_increasing_id(),
        doc_id,
        make_valid_utf8(text),
        *extra_cols,
    ).rdd
    return keyed_rdd.flatMap(
        lambda row: chunk_fn(*row)
    ).repartitionAndSortWithinPartitions(num_partitions, _get_partition_key)


def _get_partition_key(key: SortKey) -> int:
    return key[0]


def _iter_documents(
    pieces: Iterable[Chunk],
) -> Iterator[tuple[SortKey, tuple, Iterator[str]]]:
    """Group sorted chunks by document and yield ``(metadata key, metadata, text chunk iterator)`` for each."""
    for _, doc_chunks in groupby(pieces, lambda chunk: chunk[0][:2]):
        key, metadata = next(doc_chunks)
        yield key, metadata, (text for _, text in doc_chunks)


def _rekey_chunks(
    key: SortKey, segment_chunks: Iterable[tuple[int, str]]
) -> Iterator[Chunk]:
    return (
        ((*key[:2], (segment, chunk_index)), text)
        for chunk_index, (segment, text) in enumerate(segment_chunks)
        if text
    )


def _tee_to_collector(collector: Collector, pieces: Iterable[str]) -> Iterator[str]:
    for chunk in pieces:
        collector.add(chunk)
        yield chunk


def _assemble_documents(
    pieces: Iterable[Chunk], collector: Callable[[], Collector]
) -> Iterator[tuple]:
    for _, metadata, doc_chunks in _iter_documents(pieces):
        text_collector = collector()
        for chunk in doc_chunks:
            text_collector.add(chunk)
        yield *metadata, text_collector.result()
