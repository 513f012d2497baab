"""Tests for empty inputs and for recovery after executors lose cached blocks and shuffle output."""

import pytest

from reportloom.plans import flat_extract, health, master_data, sales
from tests.brute_force.model import Tables
from tests.compare import assert_rows
from tests.jobs import REFERENCE_IMPLEMENTATIONS, JOBS


def test_every_job_handles_empty_tables(spark, sample, tmp_path, side_by_side):
    tables = Tables(sample.save(tmp_path))
    side_by_side(
        lambda name: assert_rows(
            JOBS[name](spark, tables.folder), REFERENCE_IMPLEMENTATIONS[name](tables)
        ),
        JOBS,
    )


@pytest.mark.parametrize(
    "job",
    [
        flat_extract.assign_chunks,
        health.peak_concurrency,
        master_data.customer_top_parent,
        sales.top_items_by_region,
    ],
)
def test_result_is_unchanged_after_cache_and_shuffle_output_loss(spark, odd, job):
    result = job(spark, odd.folder)
    expected = list(REFERENCE_IMPLEMENTATIONS[job.__name__](odd))
    assert_rows(result, expected)
    jsc = spark.sparkContext._jsc
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(result, expected)
