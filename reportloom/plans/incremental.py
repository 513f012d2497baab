"""Incrementally update stored reports as new runs, late pages and retries arrive."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit

from reportloom.catalog import Catalog
from reportloom.operators import paging
from reportloom.operators.faults import VALIDATION_COLUMNS, apply_page_cap
from reportloom.operators.keys import ATTEMPT_ORDER, PAGE_KEY
from reportloom.operators.landed import Landed
from reportloom.session import cached
from reportloom.sinks.formats import Table
from reportloom.sinks.report_tables import (
    ERRORS,
    MANIFEST,
    RUNS,
    page_content,
    refresh_tables,
)
from reportloom.sinks.store import Load, Store, with_deletes
from reportloom.sources.tables import read_publishing_catalog, read_table

log = logging.getLogger(__name__)

# Validated attempts are stored with their content because a later load may make any failed run succeed.
ATTEMPTS = Table("attempts")


def apply_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    load_name: str,
    reports: Sequence[str] | None = None,
) -> DataFrame:
    """Apply one delivery of responses to the reports in ``out_dir`` and return the state of the affected runs.

    Maintains the same tables as ``refresh_all_reports``, all as Parquet, for the runs that have a response.
    Records are typed on ingestion, so use a new ``out_dir`` when the declared fields change.
    """
    catalog = read_publishing_catalog(spark, data_dir, reports)
    store = Store(spark, out_dir)
    landed = Landed(read_table(spark, data_dir, "responses"), catalog).only(
        *catalog.names
    )
    return stored_state(apply_load(store, landed, load_name), catalog)


def apply_load(store: Store, landed: Landed, load_name: str) -> Load:
    """Revalidate the runs in ``landed`` and replace their records, manifest, summary and error.

    Only historical attempts requested around the same times are read. Completed loads are skipped and
    interrupted loads leave no visible output, so a sequence of loads is safe to rerun.
    """
    if finished := store.finished_load(load_name):
        log.info("skipped load %s, which %s already has", load_name, store.root)
        return finished
    with store.load(load_name) as load:
        validated = landed.counted().pages()
        load.write(
            {
                ATTEMPTS: validated.select(
                    *PAGE_KEY,
                    *ATTEMPT_ORDER,
                    *VALIDATION_COLUMNS,
                    *page_content(landed.catalog),
                )
            }
        )
        new_attempts = load.read(ATTEMPTS.name)
        prior_attempts = apply_page_cap(
            store.history(ATTEMPTS.name, new_attempts, ["run_id"], "requested_at"),
            landed.catalog,
        )
        all_attempts = new_attempts.unionByName(
            prior_attempts, allowMissingColumns=True
        )
        with (
            cached(paging.latest_attempts(all_attempts, landed.catalog)) as pages,
            cached(paging.run_outcomes(pages, landed.catalog)) as runs,
        ):
            tables = refresh_tables(pages, runs, landed.catalog)
            affected_run_ids = runs.select("run_id")
            load.write(
                {
                    _keyed_by_run(table): with_deletes(df, affected_run_ids)
                    for table, df in tables.items()
                }
            )
    store.compact()
    return load


def stored_state(store: Store | Load, catalog: Catalog) -> DataFrame:
    """Return one row per stored run with its success flag, error code, and manifest and report row counts."""
    # A load replaces the same runs in every table, so avoid scanning the much larger record tables for run ids.
    read = (
        partial(store.read, keys_in=RUNS.name)
        if isinstance(store, Store)
        else store.read
    )
    combined = read(RUNS.name).select("run_id", "report", lit(False).alias("is_page"))
    parts = [read(ERRORS.name).select("run_id", "code")]
    parts += [
        read(report).select("run_id", lit(True).alias("is_record"))
        for report in catalog.names
    ]
    if catalog.has_paged:
        parts.append(read(MANIFEST.name).select("run_id", lit(True).alias("is_page")))
    for part in parts:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return combined.groupBy("run_id").agg(
        F.max("report").alias("report"),
        isnull(F.max("code")).alias("success"),
        F.max("code").alias("code"),
        count_if("is_page").alias("stored_pages"),
        count_if("is_record").alias("stored_records"),
    )


def _keyed_by_run(table: Table) -> Table:
    return Table(table.name, key=("run_id",))
