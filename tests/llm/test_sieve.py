import pytest
from pyspark.sql.functions import col, lit, nullif

from reportloom.llm.sieve import Sieve


@pytest.mark.parametrize(
    ("max_slots", "most_strangers"),
    [(1 << 20, 0.02), (16, 1)],
    ids=["roomy", "overfull"],
)
def test_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, max_slots, most_strangers
):
    keys_df = spark.range(50_000).select(
        nullif("id", lit(0)).alias("key"), (col("id") % 10 == 0).alias("wanted")
    )
    sieve = Sieve.of(keys_df.where("wanted"), "key", max_slots)
    candidates_df = sieve.possible(keys_df)
    rejected_df = sieve.ruled_out(keys_df)
    assert (
        sieve.bits.count() <= max_slots
        and candidates_df.columns == rejected_df.columns == keys_df.columns
    )
    assert (
        rejected_df.where("wanted").isEmpty()
        and candidates_df.count() + rejected_df.count() == 50_000
    )
    assert candidates_df.where("NOT wanted").count() <= most_strangers * 45_000
