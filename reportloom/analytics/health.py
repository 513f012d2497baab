"""Upstream health metrics: freshness, outages, concurrency and latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    covar_pop,
    expr,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    octet_length,
    percentile_approx,
    size,
    sqrt,
    struct,
    to_date,
    var_pop,
    when,
    zeroifnull,
)

from reportloom.operators.keys import ATTEMPT_ORDER, SERIES_KEY, SERIES_ORDER
from reportloom.operators.ordering import number_rows, previous_value, running_sum
from reportloom.session import checkpointed

TOO_MANY_REQUESTS = 429
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_freshness(
    requests: DataFrame, snapshots: DataFrame, now: Column | None = None
) -> DataFrame:
    """Return the latest snapshot, its age and the number of unsuccessful requests since, per series of scoped requests.

    By default, age is measured against the latest request overall, so reruns are deterministic.
    """
    sort_key = struct(*SERIES_ORDER)
    # Checkpointing forces a new shuffle on this side, so adaptive execution can split a skewed series.
    latest_snapshots = checkpointed(
        requests.join(snapshots, "run_id", "left_semi")
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("good"), F.max(sort_key).alias("served"))
    )
    age = _resolve_now(requests, now) - col("served_at")
    return (
        requests.join(latest_snapshots, list(SERIES_KEY), "left")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("requests"),
            zeroifnull(F.max("good")).alias("snapshots"),
            F.max("served.run_id").alias("current_run_id"),
            count_if(isnull("served") | (sort_key > col("served"))).alias("misses"),
            F.max("served.requested_at").alias("served_at"),
        )
        .withColumn("stale_seconds", age.cast("bigint"))
        .drop("served_at")
    )


def build_refresh_requests(
    requests: DataFrame,
    snapshots: DataFrame,
    max_age_seconds: int,
    now: Column | None = None,
) -> DataFrame:
    """Build a request at ``now`` for each series with a missing or stale snapshot. Run ids continue from the maximum."""
    age = col("stale_seconds")
    stale_series = (
        compute_freshness(requests, snapshots, now)
        .where(isnull(age) | (age > max_age_seconds))
        .select(*SERIES_KEY)
    )
    return number_rows(stale_series, [], SERIES_KEY, "number").select(
        (requests.agg(F.max("run_id")).scalar() + col("number")).alias("run_id"),
        "tenant_id",
        "report",
        nullif("scope", lit("")).alias("subsidiary"),
        _resolve_now(requests, now).alias("requested_at"),
    )


def find_failure_streaks(runs: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find each tenant's streaks of consecutive failed runs, with the time of recovery.

    The group key is the previous successful run, which a streak shares with the successful run that ends it.
    """
    is_failed = isnotnull("code")
    requested_at = col("requested_at")
    timeline = runs.select(
        "tenant_id",
        *SERIES_ORDER,
        "report",
        "code",
        when(~is_failed, col("run_id")).alias("good"),
    )
    return (
        previous_value(timeline, ["tenant_id"], SERIES_ORDER, "good", "last_good")
        .groupBy("tenant_id", "last_good")
        .agg(
            F.min(when(is_failed, struct(*SERIES_ORDER, "code"))).alias("first"),
            count("code").alias("failed_runs"),
            collect_set(when(is_failed, col("report"))).alias(
                "reports"
            ),  # Bounded by the catalog size.
            F.max(when(is_failed, requested_at)).alias("last_failed_at"),
            F.max(when(~is_failed, requested_at)).alias("recovered_at"),
        )
        .where(col("failed_runs") >= min_failures)
        .select(
            col("first.run_id").alias("first_run_id"),
            "tenant_id",
            col("first.code").alias("first_code"),
            "failed_runs",
            size("reports").cast("bigint").alias("reports"),
            col("first.requested_at").alias("started_at"),
            "last_failed_at",
            "recovered_at",
        )
    )


def compute_daily_concurrency(responses: DataFrame) -> DataFrame:
    """Compute calls started, calls throttled and peak concurrency at any call start, per tenant and day.

    Uses a sweep line to avoid a self-join: starts and ends are netted per timestamp, then summed in time order.
    """
    is_start = col("edge") == "started_at"
    concurrency_deltas = (
        responses.where("elapsed_ms > 0")
        .select("response_id", "tenant_id", "fetched_at", "elapsed_ms", "status")
        .distinct()
        .withColumn(
            "started_at", expr("fetched_at - elapsed_ms * INTERVAL '0.001' SECOND")
        )
        .unpivot(
            ["tenant_id", "status"], ["started_at", "fetched_at"], "edge", "instant"
        )
        .groupBy("tenant_id", "instant")
        .agg(
            F.sum(when(is_start, 1).otherwise(-1)).alias("change"),
            count_if(is_start).alias("calls"),
            count_if(is_start & (col("status") == TOO_MANY_REQUESTS)).alias(
                "throttled"
            ),
        )
    )
    return (
        running_sum(
            concurrency_deltas, ["tenant_id"], ["instant"], "change", "in_flight"
        )
        .where("calls > 0")
        .groupBy("tenant_id", to_date("instant").alias("call_day"))
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("throttled").alias("throttled"),
            F.max("in_flight").alias("peak"),
        )
    )


def summarize_retries(attempts: DataFrame) -> DataFrame:
    """Count retried pages, and those whose last retry succeeded, per report and first-attempt fault.

    The "none" row reveals initially valid pages that failed on an unnecessary retry.
    """
    fault = ifnull("fault", lit("none"))
    sort_key = struct(*ATTEMPT_ORDER)
    return (
        attempts.select(
            "run_id", "page_no", "report", *ATTEMPT_ORDER, fault.alias("fault")
        )
        .groupBy("run_id", "page_no", "report")
        .agg(
            min_by("fault", sort_key).alias("first_fault"),
            (max_by("fault", sort_key) == "none").alias("ends_sound"),
            (F.min("response_id") < F.max("response_id")).alias("was_retried"),
        )
        .groupBy("report", "first_fault")
        .agg(
            count("*").alias("pages"),
            count_if("was_retried").alias("retried"),
            count_if(col("was_retried") & col("ends_sound")).alias("sound_after_retry"),
        )
    )


def compute_latency_quantiles(responses: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 attempt latency per report, using mergeable sketches."""
    quantiles = percentile_approx(
        "elapsed_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        responses.where(isnotnull("elapsed_ms"))
        .select("response_id", "report", "elapsed_ms")
        .distinct()
        .groupBy("report")
        .agg(
            count("*").alias("attempts"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def fit_fetch_time(responses: DataFrame) -> DataFrame:
    """Fit a least-squares regression of latency (ms) on body size (kB) per report, using complete responses only."""
    covariance = covar_pop("kb", "elapsed_ms")
    slope = when(F.min("kb") == F.max("kb"), 0.0).otherwise(covariance / var_pop("kb"))
    mean_squared_error = greatest(var_pop("elapsed_ms") - slope * covariance, lit(0.0))
    return (
        responses.where(
            "status = 200 AND transport_error IS NULL AND body IS NOT NULL AND elapsed_ms IS NOT NULL"
        )
        .select(
            "response_id",
            "report",
            "elapsed_ms",
            (octet_length("body") / 1000).alias("kb"),
        )
        .distinct()
        .groupBy("report")
        .agg(
            count("*").alias("attempts"),
            (avg("elapsed_ms") - slope * avg("kb")).alias("base_ms"),
            slope.alias("ms_per_kb"),
            F.round(sqrt(mean_squared_error), 2).alias("rmse_ms"),
        )
    )


def _resolve_now(requests: DataFrame, now: Column | None) -> Column:
    return requests.agg(F.max("requested_at")).scalar() if now is None else now
