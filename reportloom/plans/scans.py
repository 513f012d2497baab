"""Ingestion jobs for upstream API endpoints and file feeds. Each job persists its responses once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    ifnull,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    when,
    zeroifnull,
)

from reportloom.catalog import PAGED_REPORTS, STANDARD_CATALOG, Catalog, Handling
from reportloom.functions.common import alias_columns
from reportloom.functions.money import sum_amounts
from reportloom.operators.envelope import DECODED_COLUMNS, decode_responses
from reportloom.operators.faults import delivery_fault, validate_attempts
from reportloom.operators.landed import Landed
from reportloom.operators.paging import trim_pages
from reportloom.operators.records import typed_records
from reportloom.session import cached
from reportloom.sinks.formats import Table
from reportloom.sinks.store import Store
from reportloom.sources.feed_files import read_feed_folder
from reportloom.sources.scan import Scanner, read_api_calls
from reportloom.sources.tables import (
    has_table,
    read_catalog,
    read_fields,
    read_landed_responses,
    read_table,
)

FEED_LINES = Table("lines")
FEED_FILES = Table("files")
FEED_QUARANTINE = Table("quarantine")


def scan_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scanner: Scanner | None = None,
) -> DataFrame:
    """Fetch all requests for authenticated, unpaged reports and return request and response metadata.

    Returns one row per request, with the size and SHA-256 of the response body. Failed requests are also
    landed and do not block other requests.
    """
    responses = _fetch_and_land(
        spark, data_dir, out_dir, scanner, col("needs_auth") & ~_is_paged()
    )
    return responses.withColumns(
        _fingerprint_columns() | _http_exchange_columns()
    ).select(
        "run_id",
        "script_id",
        "deploy_id",
        "subsidiary_sent",
        "status",
        "body_bytes",
        "body_sha256",
        "transport_failed",
    )


def scan_paged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scanner: Scanner | None = None,
) -> DataFrame:
    """Fetch each paged request until its last page, a fault or the page cap, and return each page's outcome.

    Only ``hasNextChunk`` determines a run's last page. Pages prefetched beyond it are landed but not returned.
    """
    catalog = read_catalog(spark, data_dir).handled_as(Handling.PAGED)
    outcome = (
        when(col("ending") == "silence", "missing_page")
        .when(isnotnull("fault"), col("fault"))
        .when(col("leads_on"), "more")
        .otherwise("last")
    )
    return (
        validate_attempts(
            _fetch_and_land(spark, data_dir, out_dir, scanner, _is_paged()), catalog
        )
        .withColumns(_fingerprint_columns())
        .transform(trim_pages, catalog)
        .select(
            "run_id",
            "page_no",
            outcome.alias("outcome"),
            "status",
            "body_bytes",
            "body_sha256",
        )
    )


def scan_json_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scanner: Scanner | None = None,
) -> DataFrame:
    """Fetch each public feed request, unsigned and subject to its timeout, and return its outcome."""
    outcome = (
        when(col("ending") == "silence", "missing_page")
        .when(col("ending") == "timeout", "timeout")
        .otherwise(ifnull(delivery_fault(), lit("ok")))
    )
    metadata = {"doc_kind": col("doc_kind"), **_fingerprint_columns()}
    metadata_if_ok = (
        when(col("outcome") == "ok", column).alias(name)
        for name, column in metadata.items()
    )
    return (
        decode_responses(
            _fetch_and_land(spark, data_dir, out_dir, scanner, ~col("needs_auth"))
        )
        .withColumn("outcome", outcome)
        .select("run_id", "outcome", *metadata_if_ok)
    )


def fetch_live_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scanner: Scanner | None = None,
) -> DataFrame:
    """Fetch all requests for configured reports from each tenant's account and return one row per page read.

    The optional ``account_endpoints`` table holds per-tenant endpoints. All responses land in a single
    ``responses`` table.
    """
    calls = read_api_calls(
        spark, data_dir, read_table(spark, data_dir, "report_requests")
    )
    return fetch_reports(
        calls,
        read_catalog(spark, data_dir),
        Store(spark, out_dir),
        scanner or Scanner(),
    )


def fetch_reports(
    calls: DataFrame, catalog: Catalog, store: Store, scanner: Scanner
) -> DataFrame:
    """Land the responses to ``calls`` and return request and response metadata for each page read."""
    pages = scanner.land(calls, store).withColumns(
        _fingerprint_columns() | _http_exchange_columns()
    )
    metadata_cols = (
        "endpoint",
        "script_id",
        "subsidiary_sent",
        "status",
        "body_sha256",
        "transport_failed",
    )
    columns = ["run_id", "page_no", "tenant_id", "report", *metadata_cols]
    paged_catalog = catalog.handled_as(Handling.PAGED)
    if not paged_catalog.names:
        return pages.select(columns)
    # Only paged runs can have pages past their end, so other responses do not need decoding.
    is_paged = col("report").isin(paged_catalog.names)
    trimmed_pages = trim_pages(
        validate_attempts(pages.where(is_paged), paged_catalog), paged_catalog
    )
    return trimmed_pages.select(columns).union(pages.where(~is_paged).select(columns))


def fetch_pending_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scanner: Scanner | None = None,
) -> DataFrame:
    """Fetch only the requests that have no response yet and return their run outcomes.

    To run incrementally on a schedule, set ``out_dir`` to the ``responses`` subfolder of ``data_dir``.
    """
    pending = read_table(spark, data_dir, "report_requests")
    existing = None
    if has_table(spark, data_dir, "responses"):
        existing = read_table(spark, data_dir, "responses")
        pending = pending.join(
            existing.select("run_id").distinct(), "run_id", "left_anti"
        )
    fetched = (scanner or Scanner()).land(
        read_api_calls(spark, data_dir, pending), Store(spark, out_dir), existing
    )
    return _select_run_outcomes(Landed(fetched, read_catalog(spark, data_dir)).runs())


def resume_broken_runs(
    spark: SparkSession,
    data_dir: str,
    plan_dir: str,
    out_dir: str | None = None,
    scanner: Scanner | None = None,
) -> DataFrame:
    """Fetch only the pages that ``refetch_plan`` listed in ``plan_dir`` and return the updated run outcomes."""
    calls = read_api_calls(spark, data_dir, Store(spark, plan_dir).read("requests"))
    return resume_runs(
        read_landed_responses(spark, data_dir),
        calls,
        Store(spark, out_dir),
        scanner or Scanner(),
    )


def resume_runs(
    existing: Landed, calls: DataFrame, store: Store, scanner: Scanner
) -> DataFrame:
    """Land the responses to ``calls`` and recompute their run outcomes from the new and ``existing`` pages."""
    fetched = scanner.land(calls, store, existing.responses)
    paged = existing.only(*PAGED_REPORTS)
    prior_pages = paged.responses.join(fetched.select("run_id"), "run_id", "left_semi")
    return _select_run_outcomes(
        Landed(
            prior_pages.union(fetched.select(prior_pages.columns)), paged.catalog
        ).runs()
    )


def load_feed_files(
    spark: SparkSession, data_dir: str, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse ledger files into typed ``lines``, record invalid files in ``quarantine`` and return per-file totals.

    Each file, named ``tenant_T/run_R.json``, holds one document. Empty files are invalid.
    For large tenants, use ``tenant_T/bucket_B/run_R.json`` to parallelize file listing.
    """
    catalog = STANDARD_CATALOG.only("general_ledger").with_fields(
        read_fields(spark, data_dir)
    )
    decoded = decode_responses(read_feed_folder(spark, feed_dir)).withColumn(
        "report", lit("general_ledger")
    )
    lineage_cols = ("path", "run_id", "tenant_id")
    with cached(
        decoded.select(*lineage_cols, "report", "valid", *DECODED_COLUMNS)
    ) as documents:
        store = Store(spark, out_dir).publish(
            {
                FEED_LINES: typed_records(documents, catalog, lineage_cols),
                FEED_FILES: documents.select(*lineage_cols, "valid"),
                FEED_QUARANTINE: documents.where("NOT valid").select(*lineage_cols),
            }
        )
    totals = {
        "record_count": count("*"),
        "debit": sum_amounts("debit"),
        "credit": sum_amounts("credit"),
    }
    file_totals = (
        store.read(FEED_LINES.name).groupBy("path").agg(*alias_columns(totals))
    )
    totals_if_valid = (
        when(col("valid"), zeroifnull(name)).alias(name) for name in totals
    )
    return (
        store.read(FEED_FILES.name)
        .join(file_totals, "path", "left")
        .select("run_id", "tenant_id", "valid", *totals_if_valid)
    )


def _fetch_and_land(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    scanner: Scanner | None,
    predicate: Column,
) -> DataFrame:
    calls = read_api_calls(
        spark, data_dir, read_table(spark, data_dir, "report_requests"), predicate
    )
    return (scanner or Scanner()).land(calls, Store(spark, out_dir))


def _is_paged() -> Column:
    return col("handling") == Handling.PAGED.value


def _fingerprint_columns() -> dict[str, Column]:
    return {
        "body_bytes": octet_length("body").cast("bigint"),
        "body_sha256": sha2("body", 256),
    }


def _http_exchange_columns() -> dict[str, Column]:
    request_params = col("parameters")
    return {
        "script_id": request_params["script"],
        "deploy_id": request_params["deploy"],
        "subsidiary_sent": request_params["subsidiary"],
        "transport_failed": isnotnull("transport_error") | isnull("status"),
    }


def _select_run_outcomes(runs: DataFrame) -> DataFrame:
    success = isnull("code").alias("success")
    pages_read = col("stop_page").alias("pages_read")
    return runs.select(
        "run_id", "tenant_id", "report", success, "code", pages_read, "record_count"
    )
