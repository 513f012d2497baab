"""A Bloom filter built from DataFrame functions, for pruning rows that cannot match before a join."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Each slot is a row of two numbers, which limits the broadcast to a few tens of megabytes.
MAX_SLOTS = 1 << 20

_KEYS_PER_SLOT = 4
# The six hash bits starting at each of these offsets select one bit in the key's slot.
_BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class Sieve:
    """A bounded-size Bloom filter over the values of the key column ``on``.

    The false positive rate is about 1% for up to four million keys and rises gradually beyond that. A higher rate
    sends more rows to the downstream join but does not change its result.
    """

    on: str
    slots: int
    bits: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, on: str, max_slots: int = MAX_SLOTS) -> "Sieve":
        """Build a filter from a materialised DataFrame of keys. Null is treated as a regular key."""
        num_slots = min(keys.count() // _KEYS_PER_SLOT + 1, max_slots)
        bits = keys.groupBy(_slot(on, num_slots).alias("_slot")).agg(
            bit_or(_bit_mask(on)).alias("_bits")
        )
        return cls(on, num_slots, bits)

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for all rows whose key is in the filter, plus any false positives."""
        joined = df.join(
            broadcast(self.bits), _slot(self.on, self.slots) == col("_slot"), "left"
        )
        might_contain = zeroifnull("_bits").bitwiseAND(_bit_mask(self.on)) == _bit_mask(
            self.on
        )
        return joined.withColumn(flag_col, might_contain).drop("_slot", "_bits")

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.marked(df, "_possible").where("_possible").drop("_possible")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self.marked(df, "_possible").where("NOT _possible").drop("_possible")


def _slot(on: str, num_slots: int) -> Column:
    return pmod(xxhash64(on), lit(num_slots))


def _bit_mask(on: str) -> Column:
    positions = (
        shiftright(xxhash64(on), shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
