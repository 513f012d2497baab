"""Sum the weights of each document's keys using a lookup table of any size.

The table is partitioned by key and joined with the documents' keys. Because word frequencies are heavily skewed, a
fixed-size summary is broadcast first. Each slot holds the hottest key that hashes to it, which is then resolved
map-side, and a 64-bit Bloom filter of all the slot's keys, which keeps most missing keys out of the join.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftright,
    struct,
)

from reportloom.llm.arrays import ragged_row_sums, ragged_to_list_array

# At 24 bytes per slot, the summary never exceeds 24 MB.
MAX_SLOTS = 1 << 20
PARTIAL_SUMS_SCHEMA = "weight double, hits long, rest array<long>"

# The six key bits starting at each of these offsets select one bit in the slot's Bloom filter.
_BLOOM_FILTER_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class WeightTable:
    rows: DataFrame
    summary: Broadcast

    @classmethod
    def of(cls, weights: DataFrame, max_slots: int = MAX_SLOTS) -> "WeightTable":
        """Build a table from materialized rows of a unique hash ``key``, ``weight`` and expected frequency (``heat``)."""
        num_slots = 1 << min(
            weights.count().bit_length() + 1, max_slots.bit_length() - 1
        )
        hottest_entry = F.max(struct("heat", "key", "weight")).alias("hottest")
        slot_summaries = weights.groupBy(
            col("key").bitwiseAND(num_slots - 1).alias("slot")
        ).agg(hottest_entry, _bloom_filter_agg())
        occupied_slots = slot_summaries.select(
            "slot", "hottest.key", "hottest.weight", "filter"
        ).toArrow()
        summary = np.zeros((num_slots, 3), np.uint64)
        for field_index, values in enumerate(occupied_slots.columns[1:]):
            summary[np.asarray(occupied_slots["slot"]), field_index] = np.asarray(
                values
            ).view(np.uint64)
        return cls(
            weights.select("key", "weight"),
            weights.sparkSession.sparkContext.broadcast(summary),
        )

    def completed(self, partial_results: DataFrame) -> DataFrame:
        """Add the ``rest`` keys to ``weight`` and ``hits``. Expects materialized :func:`partial_sums` output with row ids."""
        matched = partial_results.select("row", explode("rest").alias("key")).join(
            self.rows, "key"
        )
        matched_sums = matched.groupBy("row").agg(
            F.sum("weight").alias("more_weight"), count("*").alias("more_hits")
        )
        totals = {
            name: col(name) + coalesce(f"more_{name}", lit(0))
            for name in ("weight", "hits")
        }
        return (
            partial_results.join(matched_sums, "row", "left")
            .withColumns(totals)
            .drop("rest", "more_weight", "more_hits")
        )


def partial_sums(
    summary: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Return each document's ``weight`` and ``hits`` from the summary, and the keys that still need a join (``rest``)."""
    slot_keys, weights, bloom_filters = summary.take(
        keys.view(np.int64) & (len(summary) - 1), axis=0
    ).T
    is_hit = slot_keys == keys
    needs_join = ~is_hit
    for shift in _BLOOM_FILTER_SHIFTS:
        needs_join &= (bloom_filters >> (keys >> shift & 63) & 1).astype(bool)
    hit_indices = np.flatnonzero(is_hit)
    join_indices = np.flatnonzero(needs_join)
    hit_offsets = hit_indices.searchsorted(offsets)
    return {
        "weight": ragged_row_sums(weights[hit_indices].view(np.float64), hit_offsets),
        "hits": np.diff(hit_offsets),
        "rest": ragged_to_list_array(
            keys[join_indices], join_indices.searchsorted(offsets)
        ),
    }


def _bloom_filter_agg() -> Column:
    bit_positions = (
        shiftright("key", shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_FILTER_SHIFTS
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return bit_or(reduce(lambda left, right: left.bitwiseOR(right), bit_masks)).alias(
        "filter"
    )
