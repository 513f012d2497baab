"""Operational monitoring and tuning metrics for report fetches.

When ``published_dir`` (the output of a refresh) is given, jobs read stored run outcomes instead of decoding responses.
"""

from pyspark.sql import DataFrame, SparkSession

from reportloom.analytics import health
from reportloom.catalog import STANDARD_CATALOG
from reportloom.functions.common import to_utc_ntz
from reportloom.operators.columns import with_scope
from reportloom.operators.landed import IS_SNAPSHOT
from reportloom.sinks.store import publish_table
from reportloom.sources.published import read_runs
from reportloom.sources.tables import read_landed_responses, read_table

# The ledger comes from a separate feed, so it does not reflect the health of a tenant's ERP account.
_ERP_REPORTS = tuple(
    name for name in STANDARD_CATALOG.names if name != "general_ledger"
)


def report_freshness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Find the run to serve to each workbook and its staleness, and publish the result as ``current_runs``.

    Returns one row per tenant, report and subsidiary. ``misses`` counts later runs, none of which produced a report.
    """
    snapshots = read_runs(spark, data_dir, published_dir).where(IS_SNAPSHOT)
    return publish_table(
        health.compute_freshness(_read_requests(spark, data_dir), snapshots),
        "current_runs",
        out_dir,
    )


def request_stale_reports(
    spark: SparkSession,
    data_dir: str,
    published_dir: str | None = None,
    max_age_hours: int = 24,
    now: str | None = None,
) -> DataFrame:
    """Build refresh requests so that no workbook is served a report older than ``max_age_hours``.

    Returns one new ``report_requests`` row per series that is due at ``now``, an ISO timestamp string that
    defaults to the time of the latest request.
    """
    snapshots = read_runs(spark, data_dir, published_dir).where(IS_SNAPSHOT)
    return health.build_refresh_requests(
        _read_requests(spark, data_dir),
        snapshots,
        max_age_hours * 3600,
        to_utc_ntz(now) if now else None,
    )


def outage_spells(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Find each tenant's consecutive run failures, such as those caused by expired credentials or upstream downtime.

    Returns one row per streak of two or more failures, with its first fault and the time of the next successful run.
    """
    return health.find_failure_streaks(
        read_runs(spark, data_dir, published_dir, *_ERP_REPORTS)
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tenant's peak concurrent calls alongside throttled responses, to help tune ``max_per_tenant``.

    Returns one row per tenant and UTC day. A call that starts exactly when another ends does not overlap it.
    """
    return health.compute_daily_concurrency(
        read_landed_responses(spark, data_dir, *_ERP_REPORTS).responses
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often retries resolved each fault type or failed a previously valid page, to guide retry policy."""
    return health.summarize_retries(read_landed_responses(spark, data_dir).attempts())


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's median and tail latency, to help tune timeouts.

    Returns one row per report, over all attempts. Percentiles are approximate, with a rank error of at most 0.01%.
    """
    return health.compute_latency_quantiles(read_table(spark, data_dir, "responses"))


def fetch_time_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each report's fetch time per call and per kilobyte, to help tune page sizes.

    Publishes ``coefficients`` with one row per report: the least-squares fit over complete responses and its error.
    """
    return publish_table(
        health.fit_fetch_time(read_table(spark, data_dir, "responses")),
        "coefficients",
        out_dir,
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_scope(read_table(spark, data_dir, "report_requests"), STANDARD_CATALOG)
