"""Read the runs and typed records published by a refresh, so that analyses can skip decoding the responses again."""

from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reportloom.catalog import STANDARD_CATALOG, Report
from reportloom.functions.common import column
from reportloom.operators.keys import RUN_KEY, SERIES_KEY, SERIES_ORDER
from reportloom.operators.landed import IS_SNAPSHOT, Landed
from reportloom.operators.ordering import last_per_group
from reportloom.operators.records import deduplicate_by_record_id
from reportloom.sinks.report_tables import RUNS
from reportloom.sinks.store import Store
from reportloom.sources.tables import (
    read_landed_with_fields,
    read_fields,
    read_landed_responses,
)


@dataclass(frozen=True)
class Published:
    """A report stored as rows by a full or incremental refresh, exposing the same views as :class:`Landed`."""

    store: Store
    report: Report

    def typed(self) -> AbstractContextManager["Published"]:
        return nullcontext(self)

    def snapshots(self) -> DataFrame:
        return (
            self.store.read(RUNS.name)
            .where(col("report") == self.report.name)
            .where(IS_SNAPSHOT)
        )

    def identified_records(self) -> DataFrame:
        return self._records_of(self.snapshots())

    def snapshot_records(self) -> DataFrame:
        return deduplicate_by_record_id(self.identified_records())

    def current_records(self) -> DataFrame:
        return deduplicate_by_record_id(
            self._records_of(last_per_group(self.snapshots(), SERIES_KEY, SERIES_ORDER))
        )

    def _records_of(self, runs_df: DataFrame) -> DataFrame:
        records_df = self.store.read(self.report.name).select(
            "run_id",
            "page_no" if self.report.is_paged else lit(1).alias("page_no"),
            "pos",
            *map(column, self.report.columns),
            column(self.report.record_id.name).cast("string").alias("record_id"),
        )
        return records_df.join(runs_df.select(*RUN_KEY), "run_id")


def read_records(
    spark: SparkSession, data_dir: str, report: str, published_dir: str | None
) -> Landed | Published:
    """Read a report's records from the refresh in ``published_dir`` if given, otherwise from the landed responses."""
    if published_dir is None:
        return read_landed_with_fields(spark, data_dir, report)
    return Published(
        Store(spark, published_dir),
        STANDARD_CATALOG.with_fields(read_fields(spark, data_dir))[report],
    )


def read_runs(
    spark: SparkSession, data_dir: str, published_dir: str | None, *reports: str
) -> DataFrame:
    """Read the outcomes of the given reports' runs that have a response, from the same source as :func:`read_records`."""
    if published_dir is None:
        return read_landed_responses(spark, data_dir, *reports).runs()
    runs_df = Store(spark, published_dir).read(RUNS.name)
    answered_df = (
        runs_df.where("is_answered") if "is_answered" in runs_df.columns else runs_df
    )
    return answered_df.where(col("report").isin(*reports)) if reports else answered_df
