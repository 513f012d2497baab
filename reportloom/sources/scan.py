"""Fetch report runs in parallel. Requests are DataFrame rows, so they scale beyond a single machine."""

import math
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    col,
    explode,
    format_string,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    least,
    lit,
    map_filter,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reportloom.catalog import CHUNK_SIZE, FEED_TIMEOUT_MS, MAX_PAGES, Handling
from reportloom.operators.columns import requested_subsidiary
from reportloom.operators.envelope import DOCUMENT, decode_responses
from reportloom.operators.faults import delivery_fault
from reportloom.operators.keys import ATTEMPT_ORDER, REQUEST_COLUMNS
from reportloom.operators.ordering import last_per_group
from reportloom.session import cached_on_disk, checkpointed, scratch_table
from reportloom.sinks.formats import Table
from reportloom.sinks.store import Store
from reportloom.sources import fetch, oauth, transport
from reportloom.sources.tables import has_table, read_table
from reportloom.sources.transport import HttpTransport, Transport

RESPONSES = Table("responses", partition_by=("report",))
CALLS_PER_TASK_AND_WAVE = 10_000

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class Scanner:
    """Fetches reports from the upstream API with configurable transport, concurrency limits and retries.

    Each task has one request in flight, so ``max_in_flight`` is the number of tasks. It defaults to the
    cluster's core count. ``max_per_tenant`` further limits the number of tasks per ERP account.
    With ``prefetch``, a run's remaining pages are fetched in parallel once its first page reports the page
    count. This speeds up scans of a few long runs, but wastes calls when a run fails or ends early.
    A request that hits rate limiting or an outage is re-signed and retried up to ``retries`` times, with
    exponential backoff starting at ``first_wait_seconds``.
    Responses are committed in waves (batches) of about ``calls_per_wave`` calls, which bounds the work repeated
    after a task failure or interruption. By default, wave size scales with the number of tasks, so that a large
    cluster does not sit idle at many wave boundaries.
    ``credentials`` is called on the executors, so secrets never appear in a query plan, column or log.
    """

    transport: Transport = field(default_factory=HttpTransport)
    credentials: fetch.CredentialSource = oauth.credentials_from_environment
    max_in_flight: int | None = None
    max_per_tenant: int | None = None
    prefetch: bool = False
    retries: int = 0
    first_wait_seconds: float = 1.0
    calls_per_wave: int | None = None

    def land(
        self,
        calls_df: DataFrame,
        store: Store,
        external_responses_df: DataFrame | None = None,
        compact: bool = True,
    ) -> DataFrame:
        """Execute the calls once, append all attempts to the store's ``responses``, and return the latest per page.

        New response IDs are greater than any in the store or in ``external_responses_df``. If the previous scan of
        the same calls was interrupted, it is resumed; if it completed, a new scan starts. Disable ``compact`` for
        a temporary store that is read only once.
        """
        # Cache the calls, or the checksum, the transport and the waves would each re-read and re-join the requests.
        with cached_on_disk(calls_df):
            num_calls, checksum = calls_df.agg(
                F.count("*"), bit_xor(xxhash64(to_json(struct("*"))))
            ).first()
            candidate_names = (
                f"scan-{(checksum or 0) % 2**64:016x}-{number}" for number in count(1)
            )
            scan_name = next(
                name for name in candidate_names if not store.has_load(name)
            )
            if self.prefetch:
                first_calls_df = calls_df.withColumn("last_page", col("page_no"))
                first_pages_df = self._land_in_waves(
                    first_calls_df,
                    num_calls,
                    store,
                    f"{scan_name}-first",
                    external_responses_df,
                )
                remaining_calls_df = _plan_remaining_page_calls(
                    first_pages_df, calls_df
                )
                self._land_in_waves(
                    remaining_calls_df,
                    remaining_calls_df.count(),
                    store,
                    f"{scan_name}-rest",
                    external_responses_df,
                )
            else:
                self._land_in_waves(
                    calls_df,
                    num_calls,
                    store,
                    f"{scan_name}-all",
                    external_responses_df,
                )
        # Commit an empty load to mark the scan as complete.
        with store.load(scan_name):
            pass
        if compact:
            store.compact()
        phases = ("first", "rest") if self.prefetch else ("all",)
        return self._last_attempts(store, *(f"{scan_name}-{phase}" for phase in phases))

    def _land_in_waves(
        self,
        calls_df: DataFrame,
        num_calls: int,
        store: Store,
        scan_name: str,
        external_responses_df: DataFrame | None,
    ) -> DataFrame:
        existing_dfs = [] if external_responses_df is None else [external_responses_df]
        if RESPONSES.name in store.table_names():
            existing_dfs.append(store.read(RESPONSES.name))
            # Skip completed calls. Every call writes a row for its first page, regardless of the response.
            completed_df = store.read(RESPONSES.name, col("scan") == scan_name).select(
                "run_id", "page_no"
            )
            calls_df = calls_df.join(completed_df, completed_df.columns, "left_anti")
        last_id = max(map(_max_response_id, existing_dfs), default=0)

        num_waves = (
            math.ceil(
                num_calls
                / (
                    self.calls_per_wave
                    or CALLS_PER_TASK_AND_WAVE * self._tasks(calls_df)
                )
            )
            or 1
        )
        # Salt the hash, or each wave's calls would be skewed into a few fetch partitions.
        wave = pmod(xxhash64(lit("wave"), "run_id", "page_no"), lit(num_waves))
        input_df = self.transport.attach(
            calls_df.withColumn("place", lit(0))
        ).withColumn("wave", wave)
        # Write one file per wave and core. With fewer, most cores would sit idle while each wave is read back.
        file_bucket = pmod(
            xxhash64("run_id", "page_no"),
            lit(calls_df.sparkSession.sparkContext.defaultParallelism),
        )
        rebalanced_df = (
            input_df.withColumn("_piece", file_bucket)
            .hint("rebalance", "wave", "_piece")
            .drop("_piece")
        )
        with (
            scratch_table(rebalanced_df, "wave")
            if num_waves > 1
            else nullcontext(input_df)
        ) as planned_df:
            for wave_no in range(num_waves):
                responses_df = self._fetch(
                    planned_df.where(col("wave") == wave_no), last_id + 1
                )
                with store.load(f"wave-{wave_no}") as load:
                    load.write(
                        {RESPONSES: responses_df.withColumn("scan", lit(scan_name))}
                    )
                if wave_no < num_waves - 1:
                    last_id = max(last_id, _max_response_id(load.read(RESPONSES.name)))
        return self._last_attempts(store, scan_name)

    def _last_attempts(self, store: Store, *names: str) -> DataFrame:
        attempts_df = store.read(RESPONSES.name, col("scan").isin(*names))
        return (
            last_per_group(attempts_df, ["run_id", "page_no"], ATTEMPT_ORDER)
            if self.retries
            else attempts_df
        )

    def _tasks(self, calls_df: DataFrame) -> int:
        return (
            self.max_in_flight or calls_df.sparkSession.sparkContext.defaultParallelism
        )

    def _fetch(self, df: DataFrame, first_id: int) -> DataFrame:
        # Pickle these modules by value so that executors do not need the package installed.
        for module in (fetch, oauth, transport):
            cloudpickle.register_pickle_by_value(module)
        call_hash = xxhash64("run_id", "page_no")
        partition_keys = (
            ["tenant_id", pmod(call_hash, lit(self.max_per_tenant))]
            if self.max_per_tenant
            else [call_hash]
        )
        num_tasks = self._tasks(df)
        retry_delays = [
            self.first_wait_seconds * 2**retry for retry in range(self.retries)
        ]
        fetch_partition = partial(
            fetch.fetch_batches,
            connect=self.transport.connector(),
            credentials=self.credentials,
            waits=retry_delays,
        )
        response_id = (
            monotonically_increasing_id() % _ROWS_PER_TASK * num_tasks
            + spark_partition_id()
            + first_id
        )
        return (
            df.repartition(num_tasks, *partition_keys)
            .sortWithinPartitions("run_id", "page_no", "place")
            .mapInArrow(
                fetch_partition,
                from_arrow_schema(fetch.FETCH_SCHEMA, prefer_timestamp_ntz=True),
            )
            .select(response_id.alias("response_id"), "*")
        )


def plan_api_calls(
    requests_df: DataFrame,
    endpoints_df: DataFrame,
    accounts_df: DataFrame | None = None,
) -> DataFrame:
    """Plan one API call per request whose report is in ``endpoints_df``, which holds ``report_catalog`` rows.

    A call paginates from ``page_no`` until there is no next page or it reaches ``last_page``. A request may
    specify its own ``page_no`` and ``follow``, as a refetch plan does; otherwise the whole run is fetched.
    ``accounts_df`` overrides ``endpoint``, ``script_id`` and ``deploy_id`` per tenant and report; nulls fall back
    to the catalog values. Conflicting rows for one tenant and report fail the scan before any call is made.
    """
    if "page_no" not in requests_df.columns:
        requests_df = requests_df.withColumns({"page_no": lit(1), "follow": lit(True)})
    is_paged = col("handling") == Handling.PAGED.value
    # Query parameters expected by the upstream report scripts. Each page request adds its own `chunk`.
    parameters = {
        "script": col("script_id"),
        "deploy": col("deploy_id"),
        "subsidiary": when(col("takes_subsidiary"), requested_subsidiary()),
        "chunkSize": when(is_paged, ifnull("chunk_size", lit(CHUNK_SIZE))).cast(
            "string"
        ),
    }
    parameter_map = map_from_arrays(lit(list(parameters)), array(*parameters.values()))
    max_pages = ifnull("max_chunks", lit(MAX_PAGES))
    # Broadcast the catalog: it has one row per report type, regardless of the number of runs.
    joined_df = requests_df.join(broadcast(endpoints_df), "report")
    if accounts_df is not None:
        joined_df = _apply_account_overrides(joined_df, accounts_df)
    return joined_df.select(
        *REQUEST_COLUMNS,
        "endpoint",
        "needs_auth",
        ifnull("timeout_ms", when(~col("needs_auth"), FEED_TIMEOUT_MS)).alias(
            "timeout_ms"
        ),
        map_filter(parameter_map, lambda _, value: isnotnull(value)).alias(
            "parameters"
        ),
        is_paged.alias("is_paged"),
        "page_no",
        when(is_paged & col("follow"), max_pages)
        .otherwise(col("page_no"))
        .alias("last_page"),
    )


def read_api_calls(
    spark: SparkSession,
    data_dir: str,
    requests_df: DataFrame,
    catalog_filter: Column | str = "true",
) -> DataFrame:
    """Run :func:`plan_api_calls` with the filtered report catalog and any account overrides from ``data_dir``."""
    has_accounts = has_table(spark, data_dir, "account_endpoints")
    accounts_df = (
        read_table(spark, data_dir, "account_endpoints") if has_accounts else None
    )
    return plan_api_calls(
        requests_df,
        read_table(spark, data_dir, "report_catalog").where(catalog_filter),
        accounts_df,
    )


def _apply_account_overrides(
    requests_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    override_cols = ("endpoint", "script_id", "deploy_id")
    min_settings = F.min(struct(*override_cols))
    max_settings = F.max(struct(*override_cols))
    error_message = format_string(
        "tenant %d has conflicting account settings for %s", "tenant_id", "report"
    )
    unique_settings = when(min_settings == max_settings, min_settings).otherwise(
        raise_error(error_message)
    )
    overrides_df = accounts_df.groupBy("tenant_id", "report").agg(
        unique_settings.alias("own")
    )
    resolved_cols = {name: ifnull(f"own.{name}", name) for name in override_cols}
    return requests_df.join(overrides_df, ["tenant_id", "report"], "left").withColumns(
        resolved_cols
    )


def _max_response_id(responses: DataFrame) -> int:
    return responses.agg(F.max("response_id")).first()[0] or 0


def _plan_remaining_page_calls(
    first_pages_df: DataFrame, calls_df: DataFrame
) -> DataFrame:
    """Plan one call per remaining page, based on the first page's ``totalChunks``.

    That count is only a hint, so the last call continues paginating.
    """
    has_next_page = isnull(delivery_fault()) & DOCUMENT["hasNextChunk"].is_truthy
    page_count = when(
        has_next_page, zeroifnull(DOCUMENT["totalChunks"].whole_number("int"))
    )
    page_counts_df = checkpointed(
        decode_responses(first_pages_df).select(
            "run_id", "page_no", page_count.alias("announced")
        )
    )
    page_no = col("page_no")
    last_page = col("last_page")
    return (
        calls_df.where(page_no < last_page)
        .join(page_counts_df.where(isnotnull("announced")), ["run_id", "page_no"])
        .withColumn(
            "expected_end", least(greatest("announced", page_no + 1), last_page)
        )
        .withColumn("page_no", explode(sequence(page_no + 1, "expected_end")))
        .withColumn(
            "last_page",
            when(page_no == col("expected_end"), last_page).otherwise(page_no),
        )
        .select(calls_df.columns)
    )
