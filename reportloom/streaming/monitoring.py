"""Streaming monitoring of paginated run states, hourly health metrics and overdue requests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hour,
    isnull,
    lit,
    make_dt_interval,
    octet_length,
    to_date,
    when,
    zeroifnull,
)

from reportloom.catalog import PAGED_REPORTS, Catalog
from reportloom.functions.common import alias_columns, to_utc_ntz
from reportloom.operators import paging
from reportloom.operators.envelope import decode_responses
from reportloom.operators.faults import (
    VALIDATION_COLUMNS,
    delivery_fault,
    apply_page_cap,
)
from reportloom.operators.keys import ATTEMPT_ORDER, PAGE_KEY
from reportloom.operators.landed import Landed
from reportloom.operators.ordering import last_per_group
from reportloom.sinks.formats import Table
from reportloom.sinks.store import Load, Store, with_deletes

ATTEMPTS = Table("attempts")
RUN_STATES = Table("run_states", key=("run_id",))
HOURS = Table("hours", key=("report", "hour_start"))
SIGHTINGS = Table("sightings")
ALERTS = Table("alerts", key=("run_id",))

REPLY_DEADLINE_SECONDS = 600

_REQUEST_COLUMNS = ("run_id", "tenant_id", "report", "requested_at")


def assemble_runs(batch: DataFrame, store: Store, load: Load, catalog: Catalog) -> None:
    """Mark each paginated run as complete, failed or waiting in ``run_states``. A retry can change any state."""
    landed = Landed(batch, catalog).only(*PAGED_REPORTS)
    load.write(
        {
            ATTEMPTS: landed.pages().select(
                *PAGE_KEY, *ATTEMPT_ORDER, *VALIDATION_COLUMNS
            )
        }
    )
    incoming_df = load.read(ATTEMPTS.name)
    all_attempts_df = incoming_df.unionByName(
        store.history(ATTEMPTS.name, incoming_df, ["run_id"], "requested_at")
    )
    runs_df = paging.run_outcomes(
        paging.latest_attempts(apply_page_cap(all_attempts_df, catalog), catalog),
        catalog,
    )
    state = (
        when(isnull("code"), "complete")
        .when(col("code") == "missing_page", "waiting")
        .otherwise("failed")
    )
    states_df = runs_df.select(
        "run_id",
        "report",
        state.alias("run_state"),
        "code",
        "stop_page",
        "record_count",
    )
    load.write({RUN_STATES: states_df})


def hourly_health(batch: DataFrame, store: Store, load: Load) -> None:
    """Update ``hours`` with attempts, faults, bytes and max latency per report and hour, including late data."""
    attempts_df = (
        decode_responses(batch)
        .withColumns({"fault": delivery_fault(), "bytes": octet_length("body")})
        .select("response_id", "report", "fetched_at", "elapsed_ms", "fault", "bytes")
    )
    load.write({ATTEMPTS: _get_new_attempts(attempts_df, store)})
    counters = {
        "attempts": count("*"),
        "transport_faults": count_if(col("fault") == "transport"),
        "http_faults": count_if(col("fault") == "http"),
        "json_faults": count_if(col("fault") == "invalid_json"),
        "body_bytes": zeroifnull(F.sum("bytes")),
    }
    # Avoid date_trunc, which converts through the session time zone.
    hour_start = to_date("fetched_at").cast("timestamp_ntz") + make_dt_interval(
        hours=hour("fetched_at")
    )
    increments_df = (
        load.read(ATTEMPTS.name)
        .groupBy("report", hour_start.alias("hour_start"))
        .agg(*alias_columns(counters), F.max("elapsed_ms").alias("max_elapsed_ms"))
    )
    hourly_df = (
        increments_df.unionByName(store.history(HOURS.name, increments_df, HOURS.key))
        .groupBy(*HOURS.key)
        .agg(
            *(F.sum(name).alias(name) for name in counters),
            F.max("max_elapsed_ms").alias("max_elapsed_ms")
        )
    )
    load.write({HOURS: hourly_df})


def union_requests_and_responses(
    requests_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Union both streams for :func:`unanswered_requests`. Request rows have a null ``fetched_at``."""
    return requests_df.select(*_REQUEST_COLUMNS).unionByName(
        responses_df.select(*_REQUEST_COLUMNS, "fetched_at"), allowMissingColumns=True
    )


def unanswered_requests(batch: DataFrame, store: Store, load: Load) -> None:
    """Update ``alerts`` with requests that are unanswered or whose first response was fetched after ``due_at``.

    Requests and responses may arrive in either order. A response fetched on time but ingested late clears the alert.
    Requests are listed as soon as they arrive, so alerting systems should pass the current time to :func:`read_alerts`.
    """
    run_activity_df = batch.groupBy(*_REQUEST_COLUMNS).agg(
        bool_or(isnull("fetched_at")).alias("is_requested"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    load.write({SIGHTINGS: run_activity_df})
    incoming_df = load.read(SIGHTINGS.name)
    first_fetched_at = col("first_fetched_at")
    alerts_df = (
        incoming_df.unionByName(
            store.history(SIGHTINGS.name, incoming_df, ["run_id"], "requested_at")
        )
        .groupBy(*_REQUEST_COLUMNS)
        .agg(
            bool_or("is_requested").alias("is_requested"),
            F.min(first_fetched_at).alias("first_fetched_at"),
        )
        .withColumn(
            "due_at",
            col("requested_at") + make_dt_interval(secs=lit(REPLY_DEADLINE_SECONDS)),
        )
        .withColumn(
            "verdict",
            when(isnull(first_fetched_at), "unanswered").when(
                first_fetched_at > col("due_at"), "slow"
            ),
        )
        .where("is_requested AND verdict IS NOT NULL")
        .select("run_id", "tenant_id", "report", "verdict", first_fetched_at, "due_at")
    )
    load.write({ALERTS: with_deletes(alerts_df, incoming_df.select("run_id"))})


def read_alerts(store: Store, due_by: datetime | None = None) -> DataFrame:
    """Read the stored alerts, optionally filtered to those with a deadline before ``due_by``."""
    alerts_df = store.read(ALERTS.name)
    if due_by:
        alerts_df = alerts_df.where(col("due_at") < to_utc_ntz(due_by))
    return alerts_df.drop("due_at")


def _get_new_attempts(attempts_df: DataFrame, store: Store) -> DataFrame:
    """Deduplicate attempts and drop those that are already stored.

    Duplicates share the same ``fetched_at``, so only stored IDs within the batch's time range are read.
    """
    deduplicated_df = last_per_group(attempts_df, ["response_id"], ["fetched_at"])
    if ATTEMPTS.name not in store.table_names():
        return deduplicated_df
    existing_ids_df = store.read_during(
        ATTEMPTS.name, attempts_df, "fetched_at"
    ).select("response_id")
    return deduplicated_df.join(existing_ids_df, "response_id", "left_anti")
