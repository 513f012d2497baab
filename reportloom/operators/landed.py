"""Attempt, page, run and snapshot views over landed responses."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, octet_length, when

from reportloom.catalog import STANDARD_CATALOG, Catalog
from reportloom.operators import paging
from reportloom.operators.columns import matches_subsidiary
from reportloom.operators.faults import VALIDATION_COLUMNS, validate_attempts
from reportloom.operators.keys import PAGE_KEY, SERIES_KEY, SERIES_ORDER
from reportloom.operators.ordering import last_per_group
from reportloom.operators.records import (
    keyed_records,
    packed_records,
    unpack_records,
    with_record_id,
)
from reportloom.session import checkpointed, can_broadcast, scratch_table

IS_SNAPSHOT = "code IS NULL AND NOT declined"

# Maximum and minimum bytes of JSON that one task explodes into rows. The minimum applies only given enough input.
MOST_BYTES_EXPANDED = 16 << 20
LEAST_BYTES_EXPANDED = 256 << 10


@dataclass(frozen=True)
class Landed:
    """A DataFrame in the ``responses`` schema and the catalog used to parse it.

    Responses are validated map-side, so a job that needs no records shuffles only validation results and its
    ``derived`` columns, which are added to the decoded response in order. Other jobs start from :meth:`counted`,
    which deduplicates to one attempt per page and sets ``is_counted``.
    """

    responses: DataFrame
    catalog: Catalog = STANDARD_CATALOG
    is_counted: bool = False

    def only(self, *reports: str) -> Landed:
        """Filter to the responses for the given reports."""
        responses = self.responses.where(col("report").isin(*reports))
        return replace(self, responses=responses, catalog=self.catalog.only(*reports))

    def counted(self) -> Landed:
        """Deduplicate to the latest attempt for each page before decoding any response.

        This shuffles whole responses, which a job that keeps their content must do anyway. In return, superseded
        attempts and duplicates are never decoded, and decoding is balanced regardless of the input file layout.
        """
        if self.is_counted:
            return self
        return Landed(
            paging.latest_attempts(self.responses, self.catalog),
            self.catalog,
            is_counted=True,
        )

    def tasks_to_expand(self) -> int:
        """Compute the number of tasks for exploding responses into rows. Runs a Spark job to sum the body sizes.

        By default, Spark sizes tasks by compressed shuffle bytes, which greatly underestimates the data they then sort.
        """
        total_bytes = (
            self.responses.agg(F.sum(octet_length(col("body").cast("string")))).first()[
                0
            ]
            or 0
        )
        num_cores = self.responses.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(total_bytes / MOST_BYTES_EXPANDED),
            min(num_cores, total_bytes // LEAST_BYTES_EXPANDED),
            1,
        )
        # Round up to a multiple of the core count so no core is idle during the last wave of tasks.
        return (
            num_tasks
            if num_tasks < num_cores
            else math.ceil(num_tasks / num_cores) * num_cores
        )

    def for_subsidiary(self, subsidiary: str | None) -> Landed:
        """Filter to the runs that requested ``subsidiary``. None and "" select the default."""
        takes_subsidiary = self.catalog.report_is(
            lambda report: report.takes_subsidiary
        )
        return replace(
            self,
            responses=self.responses.where(
                takes_subsidiary & matches_subsidiary(subsidiary)
            ),
        )

    @contextmanager
    def typed(self) -> Iterator[TypedPages]:
        """Decode each response once into a scratch table, for callers that need both run outcomes and records."""
        pages = self.counted().pages(
            records=when(isnull("fault"), packed_records(self.catalog))
        )
        with scratch_table(
            pages.select(*PAGE_KEY, *VALIDATION_COLUMNS, "records")
        ) as stored_pages:
            yield TypedPages(stored_pages, self.catalog)

    def attempts(self, **derived: Column) -> DataFrame:
        """Return all attempts, each validated independently."""
        attempts = validate_attempts(self.responses, self.catalog)
        for name, value in derived.items():
            attempts = attempts.withColumn(name, value)
        return attempts

    def pages(self, **derived: Column) -> DataFrame:
        """Return the latest attempt for each page."""
        attempts = self.attempts(**derived)
        return (
            attempts
            if self.is_counted
            else paging.latest_attempts(attempts, self.catalog)
        )

    def good_pages(self, **derived: Column) -> DataFrame:
        """Return the pages read by successful runs."""
        return paging.good_pages(self.pages(**derived), self.catalog)

    def runs(self) -> DataFrame:
        """Return the outcome of every run that has a response."""
        return paging.run_outcomes(self.pages(), self.catalog)

    def snapshots(self) -> DataFrame:
        """Return the successful runs that contain a report rather than a failure envelope."""
        return self.runs().where(IS_SNAPSHOT)

    def snapshot_pages(self, **derived: Column) -> DataFrame:
        """Return the pages of all snapshots."""
        return self.good_pages(**derived).where(~col("declined"))

    def snapshot_records(self) -> DataFrame:
        """Return the keyed records of all snapshots."""
        return keyed_records(self.counted().snapshot_pages(), self.catalog)

    def current_snapshots(self) -> DataFrame:
        """Return the latest snapshot in each series."""
        return last_per_group(self.snapshots(), SERIES_KEY, SERIES_ORDER)

    def current_pages(self) -> DataFrame:
        """Return the pages of the latest snapshot in each series."""
        if self.catalog.has_paged:
            return self.pages_of(self.current_snapshots())
        return last_per_group(self.counted().snapshot_pages(), SERIES_KEY, SERIES_ORDER)

    def current_records(self) -> DataFrame:
        """Return the keyed records of the latest snapshot in each series."""
        return keyed_records(self.current_pages(), self.catalog)

    def pages_of(self, runs: DataFrame) -> DataFrame:
        """Return the pages read by the given runs, decoding only those responses.

        A small set of runs is broadcast, so unrelated responses are never shuffled. Otherwise the join is by
        page and follows deduplication, which avoids both an extra shuffle and hot keys.
        """
        selected_runs = checkpointed(runs.select("run_id", "stop_page"))
        if can_broadcast(selected_runs):
            matched = self.responses.join(broadcast(selected_runs), "run_id").where(
                "page_no <= stop_page"
            )
            return replace(self, responses=matched.drop("stop_page")).counted().pages()
        deduped = self.counted()
        page_keys = paging.page_numbers(selected_runs)
        return replace(
            deduped,
            responses=deduped.responses.join(
                page_keys.hint("merge"), page_keys.columns
            ),
        ).pages()


@dataclass(frozen=True)
class TypedPages:
    """Materialized pages with validation results and packed records. Only validation results are grouped by run."""

    pages: DataFrame
    catalog: Catalog

    def snapshots(self) -> DataFrame:
        return paging.run_outcomes(self.pages, self.catalog).where(IS_SNAPSHOT)

    def records(self) -> DataFrame:
        """Return the records of all snapshots."""
        return unpack_records(
            paging.good_stored_pages(self.pages, self.catalog).where("NOT declined"),
            self.catalog,
        )

    def identified_records(self) -> DataFrame:
        """Return the records of all snapshots with their ``record_id``, including duplicates."""
        return with_record_id(self.records(), self.catalog)
