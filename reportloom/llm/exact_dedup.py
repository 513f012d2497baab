"""Exact deduplication using a tree merge of sorted digest runs across partitions.

Each partition sorts its digests into runs. In every round, the runs of ``fan_in`` adjacent partitions are combined,
as in a binomial reduction, and a k-way merge keeps one entry per text with its smallest id. As the number of logical
partitions (the ``holder`` column) shrinks, their digests are split into more ranges, each merged separately. Every
round therefore has about the same number and size of merges, and no task ever loads all digests. However many
duplicates a text has, a merge sees at most one entry for it per run.
"""

import heapq
import math
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from reportloom.functions.common import integer_divide
from reportloom.llm.rows import (
    WHITESPACE_PATTERN,
    filter_kept_documents,
    doc_key_column,
    materialize_with_row_ids,
    doc_text_column,
)

FAN_IN = 8
DIGESTS_PER_RANGE = 200_000

# Fields: fingerprint, null-id flag, document id, row id, and number of rows merged into the entry.
_ENTRY_FORMAT = "<44s?qqq"
Entry = tuple[bytes, bool, int, int, int]
_RUNS_SCHEMA = "digest_range long, holder long, run binary"
_GROUP_COLUMN_TYPES = {
    "fingerprint": "binary",
    "keep_id": "long",
    "keep_row": "long",
    "group_size": "long",
}


def exact_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_in: int = FAN_IN,
    digests_per_range: int = DIGESTS_PER_RANGE,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are compared after collapsing consecutive ASCII whitespace to one space; null is treated as empty. Every
    merge guards against SHA-256 collisions by also comparing the text's length and an independent hash. Exactly
    one row per group is kept, even among identical rows: the one with the smallest id, with null ids sorted last.
    """
    return _flag_duplicates(
        documents, id_col, text_col, fan_in, digests_per_range
    ).drop("key")


def drop_exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, unchanged and with all their columns."""
    return filter_kept_documents(
        documents,
        _flag_duplicates(documents, id_col, text_col, FAN_IN, DIGESTS_PER_RANGE),
        id_col,
        text_col,
    )


def merge_runs(runs: Iterable[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs, keeping the smallest entry for each fingerprint and summing the counts."""
    for _, duplicates in groupby(heapq.merge(*runs), itemgetter(0)):
        *min_entry, count = next(duplicates)
        yield (*min_entry, count + sum(entry[-1] for entry in duplicates))


def plan_merge_rounds(
    num_digests: int,
    num_partitions: int,
    max_partition_size: int,
    fan_in: int,
    digests_per_range: int,
) -> list[int]:
    """Return the number of digest ranges per round, given input partitions of up to ``max_partition_size`` digests."""
    ranges: list[int] = []
    while not ranges or num_partitions > 1:
        num_partitions = math.ceil(num_partitions / fan_in)
        max_partition_size = min(max_partition_size * fan_in, num_digests)
        ranges.append(math.ceil(max_partition_size / digests_per_range))
    return ranges


def _flag_duplicates(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    fan_in: int,
    digests_per_range: int,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    digests = materialize_with_row_ids(
        _compute_fingerprints(documents, id_col, text_col)
    )
    partition_stats = (
        digests.groupBy("holder")
        .count()
        .agg(F.sum("count"), F.max("holder") + 1, F.max("count"))
        .first()
    )
    num_digests, num_partitions, max_partition_size = (
        value or 1 for value in partition_stats
    )
    digests_per_core = math.ceil(
        num_digests / documents.sparkSession.sparkContext.defaultParallelism
    )
    first_ranges, *later_ranges = plan_merge_rounds(
        num_digests,
        num_partitions,
        max_partition_size,
        fan_in,
        min(digests_per_range, digests_per_core),
    )

    doc_id = col("key.doc_id")
    entries = digests.select(
        "holder",
        "fingerprint",
        doc_id.isNull(),
        coalesce(doc_id, lit(0)),
        "row",
        lit(1),
    )
    runs = entries.toDF(
        "holder", "fingerprint", "no_id", "id", "row", "count"
    ).mapInArrow(partial(_build_sorted_runs, ranges=first_ranges), _RUNS_SCHEMA)
    for next_ranges in (*later_ranges, 1):
        reassigned_runs = runs.withColumn(
            "holder", integer_divide(col("holder"), fan_in)
        )
        runs = reassigned_runs.groupBy("digest_range", "holder").applyInArrow(
            _make_run_merger(next_ranges), _RUNS_SCHEMA
        )

    groups = runs.mapInArrow(
        _unpack_runs, ", ".join(map(" ".join, _GROUP_COLUMN_TYPES.items()))
    )
    return digests.join(groups, "fingerprint").select(
        "key",
        doc_id,
        "keep_id",
        "group_size",
        (col("row") == col("keep_row")).alias("kept"),
        lower(F.hex(substring("fingerprint", 1, 32))).alias("text_sha256"),
    )


def _compute_fingerprints(
    documents: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Fingerprint each normalised text as its SHA-256, followed by its xxHash64 and byte length as collision checks."""
    normalised_text = regexp_replace(doc_text_column(text_col), WHITESPACE_PATTERN, " ")
    normalised = documents.select(
        doc_key_column(id_col, text_col), normalised_text.alias("text")
    )
    collision_checks = lpad(F.hex(xxhash64("text")), 16, "0"), lpad(
        F.hex(octet_length("text")), 8, "0"
    )
    fingerprint = unhex(concat(sha2("text", 256), *collision_checks))
    return normalised.select(
        "key", fingerprint.alias("fingerprint"), spark_partition_id().alias("holder")
    )


def _build_sorted_runs(
    batches: Iterable[pa.RecordBatch], ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = sorted(zip(*(values.to_pylist() for values in batch.columns)))
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            yield from _partition_run(
                merge_runs([(row[1:] for row in partition_rows)]), partition_id, ranges
            ).to_batches()


def _make_run_merger(ranges: int) -> Callable[[pa.Table], pa.Table]:
    def merge(runs: pa.Table) -> pa.Table:
        return _partition_run(
            merge_runs(map(_unpack_entries, runs["run"].to_pylist())),
            runs["holder"][0].as_py(),
            ranges,
        )

    return merge


def _partition_run(run: Iterable[Entry], partition_id: int, ranges: int) -> pa.Table:
    """Split a sorted run into equal-width digest ranges and return one packed row per non-empty range."""
    entries_by_range = groupby(
        run, lambda entry: int.from_bytes(entry[0][:8], "big") * ranges >> 64
    )
    packed = {
        range_id: b"".join(struct.pack(_ENTRY_FORMAT, *entry) for entry in entries)
        for range_id, entries in entries_by_range
    }
    return pa.table(
        {
            "digest_range": list(packed),
            "holder": [partition_id] * len(packed),
            "run": list(packed.values()),
        }
    )


def _unpack_entries(run: bytes) -> Iterator[Entry]:
    return struct.iter_unpack(_ENTRY_FORMAT, run)


def _unpack_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in (run for batch in batches for run in batch["run"].to_pylist()):
        fingerprints, null_id_mask, doc_ids, row_ids, counts = zip(
            *_unpack_entries(run)
        )
        keep_ids = pa.array(doc_ids, pa.int64(), mask=pa.array(null_id_mask))
        yield pa.record_batch(
            dict(zip(_GROUP_COLUMN_TYPES, (fingerprints, keep_ids, row_ids, counts)))
        )
