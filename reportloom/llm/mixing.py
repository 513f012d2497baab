"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed word count.
Slot ``i`` of the mix is assigned to the source whose range of the unit interval contains the ``i``-th van der Corput
point, and a source's ``k``-th slot holds its ``k``-th block. As a result, any contiguous range of the mix
approximates the target proportions, as does the mix as a whole.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    ceil,
    col,
    conv,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    regexp_count,
    reverse,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reportloom.functions.common import column, integer_divide
from reportloom.llm.rows import (
    WORD_PATTERN,
    block_indices,
    count_blocks,
    doc_key_column,
    materialize_with_row_ids,
    deduplicate_repeated_keys,
    broadcast_if_small,
    stored,
    doc_text_column,
    with_keys,
)

# Weights keyed by source, or a sequence assigned round-robin to the sources sorted by code point, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

MIX_POSITION = "mix_position"
ROWS_PER_BUCKET = 4096
_POINTS_PER_CELL = 256


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a weighted mix of sources.

    ``sources``: ``source``, ``source_size``, ``weight`` and ``target`` per source, with sizes in words.
    ``sized``: ``row`` ID, ``key``, ``source`` and ``size`` per document.
    ``pieces``: the document segments in the mix, whose order is given by ``slot`` and ``position``. Each spans
    ``words`` words, starting at ``first_word``, of the document with that ``row`` and ``doc_id``. Slot numbers are
    not consecutive.
    """

    documents: DataFrame
    key: Column
    sources: DataFrame
    sized: DataFrame
    pieces: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per document."""
        sampled_words = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        usage_df = self.sized.join(sampled_words, "row", "left").join(
            self.sources.drop("source"), "source_key"
        )
        return usage_df.fillna(0, ["taken"]).select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self) -> DataFrame:
        """Return a full document row for each occurrence in the mix, ordered by start position.

        Files are not read back in write order, so the order is also recorded in ``mix_position``. Its values are
        unique but not consecutive, and it replaces any existing column of that name. The document that reaches its
        source's target is included only if at least half of it is sampled.
        """
        start_position = F.min(col("slot") * self.block_words + col("position")).alias(
            "begin"
        )
        occurrences = (
            self.pieces.groupBy("row", "epoch")
            .agg(start_position, F.sum("words").alias("words"))
            .join(self.sized, "row")
        )
        included = stored(
            occurrences.where(2 * col("words") >= col("size")).select("key", "begin")
        )
        # Duplicate rows share a key but each has its own occurrences, so deduplicate to avoid join fan-out.
        duplicate_keys = stored(
            self.sized.groupBy("key").count().where(col("count") > 1).select("key")
        )
        deduplicated = deduplicate_repeated_keys(
            with_keys(self.documents, self.key), duplicate_keys
        )
        with_position = (
            col("document").withField(MIX_POSITION, col("begin")).alias("document")
        )
        return (
            deduplicated.join(broadcast_if_small(included), "key")
            .orderBy("begin")
            .select(with_position)
            .select("document.*")
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> Mix:
    """Plan a mix of ``budget`` times the corpus word count, allocated across sources by ``weights``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Targets
    are met to the nearest word, and all of a source's documents are sampled before any is repeated. Null is treated
    as its own source. Sources without a positive weight and documents without words are never sampled. The shuffle
    depends only on ``seed`` and the document IDs and texts, so results are reproducible.
    """
    source = column(source_col).cast("string")
    key = (
        doc_key_column(id_col, text_col)
        .withField("source_hash", xxhash64(source))
        .alias("key")
    )
    word_count = regexp_count(doc_text_column(text_col), lit(WORD_PATTERN)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(source.alias("name"))
    doc_sizes = materialize_with_row_ids(
        documents.select(
            key,
            source.alias("source"),
            source_key.alias("source_key"),
            word_count.alias("size"),
        )
    )

    totals = doc_sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    indexed = totals.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    sources = _allocate_targets(
        indexed.withColumn("weight", _weight(weights)), budget, max_epochs
    )
    sources = stored(_with_quotas(sources, block_words))

    blocks = _blocks(doc_sizes, sources, block_words, seed, rows_per_bucket)
    segments = blocks.join(
        _build_schedule(sources, rows_per_bucket), ["source_no", "block"]
    )
    return Mix(
        documents,
        key,
        sources.select("source", "source_size", "weight", "target", "source_key"),
        doc_sizes,
        segments.select(
            "slot",
            "position",
            "source",
            "doc_id",
            "row",
            "epoch",
            "first_word",
            "words",
        ),
        block_words,
    )


def _weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        source_keys = array(
            *(struct(lit(name).cast("string").alias("name")) for name in weights)
        )
        index, values = (
            array_position(source_keys, col("source_key")) - 1,
            weights.values(),
        )
    else:
        index, values = col("source_no") % len(weights), weights
    return greatest(
        get(lit([float(value) for value in values]), index.cast("int")), lit(0.0)
    )


def _allocate_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weighted water-filling, redistributing the excess from capped sources.

    Sources saturate in ascending order of cap / weight. Each source gives a candidate level (words per unit of
    weight) by assuming that all earlier sources are saturated. The actual level is the maximum of these candidates.
    """
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    saturation_window = Window.orderBy(try_divide(cap, weight), "source_no")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(full_window) * float(budget) - (
        F.sum(cap).over(saturation_window) - cap
    )
    remaining_weight = F.sum(weight).over(full_window) - (
        F.sum(weight).over(saturation_window) - weight
    )
    with_levels = sources.withColumn(
        "level", try_divide(remaining_budget, remaining_weight)
    )
    return with_levels.withColumn(
        "target", least(cap, weight * F.max("level").over(full_window))
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's integer word ``quota`` and its schedule points, one per block from ``first_point``."""
    quota = F.round("target").cast("long")
    quotas_df = sources.withColumns(
        {"quota": quota, "points": integer_divide(quota + block_words - 1, block_words)}
    )
    return quotas_df.withColumn(
        "first_point", F.sum("points").over(Window.orderBy("source_no")) - col("points")
    )


def _build_schedule(sources: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Assign slots to sources, returning ``slot``, ``source_no`` and ``block`` (the slot's rank within its source).

    The first ``2**bits`` van der Corput points are the bit-reversed slot numbers, which form a permutation. Each
    source therefore gets exactly as many slots as it needs. Slots whose point maps to no source are left unused.
    """
    total_points = sources.agg(F.sum("points")).first()[0] or 0
    bits = max(total_points - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    slots = sources.sparkSession.range(1 << bits).select(
        col("id").alias("slot"),
        point.alias("point"),
        integer_divide(point, _POINTS_PER_CELL).alias("cell"),
    )
    first_point = col("first_point")
    last_point = col("first_point") + col("points") - 1
    cells = sequence(
        integer_divide(first_point, _POINTS_PER_CELL),
        integer_divide(last_point, _POINTS_PER_CELL),
    )
    source_cells = sources.where(col("points") > 0).withColumn("cell", explode(cells))
    assigned_slots = slots.join(source_cells, "cell").where(
        col("point").between(first_point, last_point)
    )
    bucketed = assigned_slots.select(
        "source_no",
        "slot",
        integer_divide(col("slot"), rows_per_bucket).alias("bucket"),
        lit(1).alias("size"),
    )
    return _with_start_offsets(bucketed, "slot").select(
        "slot", "source_no", col("start").alias("block")
    )


def _blocks(
    doc_sizes: DataFrame,
    sources: DataFrame,
    block_words: int,
    seed: int,
    rows_per_bucket: int,
) -> DataFrame:
    """Shuffle each source's documents and split them into segments at block boundaries, up to its quota."""
    eligible = doc_sizes.where(col("size") > 0).join(
        sources.where(col("quota") > 0).drop("source"), "source_key"
    )
    with_epochs = eligible.withColumn(
        "epochs", ceil(col("quota") / col("source_size")).cast("int")
    )
    sort_hash = xxhash64(lit(seed), "epoch", "key")
    bucket = struct(
        "epoch",
        pmod(sort_hash, count_blocks(col("rows"), rows_per_bucket)).alias("number"),
    )
    shuffled = with_epochs.withColumn("epoch", explode(block_indices("epochs"))).select(
        "source_no",
        "source",
        "quota",
        "key.doc_id",
        "row",
        "size",
        "epoch",
        sort_hash.alias("lot"),
        bucket.alias("bucket"),
    )

    start = col("start")
    end = least(col("start") + col("size"), "quota")
    within_quota = _with_start_offsets(shuffled, "lot", "row").where(
        start < col("quota")
    )
    spanned_blocks = sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    segments = within_quota.withColumn("block", explode(spanned_blocks))
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    return segments.withColumns(
        {
            "position": segment_start - block_start,
            "first_word": segment_start - start,
            "words": least(end, block_start + block_words) - segment_start,
        }
    )


def _with_start_offsets(df: DataFrame, *order: str) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` per source, ordered by ``bucket`` and then ``order``.

    The per-source window processes only one total per bucket, so a large source is spread across many tasks.
    """
    totals = df.groupBy("source_no", "bucket").agg(F.sum("size").alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("bucket")
    ) - col("total")
    offsets = totals.select("source_no", "bucket", bucket_offset.alias("offset"))
    bucket_window = (
        Window.partitionBy("source_no", "bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("offset") + F.sum("size").over(bucket_window) - col("size")
    return df.join(offsets, ["source_no", "bucket"]).withColumn("start", start)
