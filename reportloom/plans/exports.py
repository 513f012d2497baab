"""Export JSON payloads, nested bundles, complete replies and CSV chunks for spreadsheet and BI clients."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    from_json,
    ifnull,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    regexp_extract,
    size,
    transform,
    try_parse_json,
    when,
    zeroifnull,
)

from reportloom.catalog import (
    CHUNK_SIZE,
    PAGED_REPORTS,
    STANDARD_CATALOG,
    Handling,
    Report,
)
from reportloom.functions.common import alias_columns, column
from reportloom.functions.json_values import Json
from reportloom.operators.envelope import (
    DATA,
    LARGE_JSON_OPTIONS,
    parse_large_json,
    payload_text,
    read_payload,
)
from reportloom.operators.faults import VALIDATION_COLUMNS, records_in
from reportloom.operators.keys import PAGE_KEY
from reportloom.operators.leaves import flatten, payload_nodes
from reportloom.operators.ordering import assign_chunks
from reportloom.operators.paging import good_pages
from reportloom.operators.records import typed_records
from reportloom.session import cached
from reportloom.sinks.bundles import BUNDLES, build_bundles, publish_bundles
from reportloom.sinks.formats import FILE, LINE, Table
from reportloom.sinks.replies import REPLIES, build_replies
from reportloom.sinks.report_tables import MANIFEST, SUMMARY
from reportloom.sinks.store import FULL, Store
from reportloom.sources.tables import (
    read_landed_with_fields,
    read_landed_responses,
    read_table,
)

PAYLOADS = Table("payloads", "json", partition_by=("report",), nested="payload")
LEAVES = Table("leaves", partition_by=("report",))
CHUNKED_LINES = Table("cut", partition_by=("wave",))
BLOCKS = Table("blocks", "csv")

_PASS_THROUGH_HANDLINGS = (
    Handling.DATA_ONLY,
    Handling.SINGLE_ROW,
    Handling.DATA_OR_SELF,
    Handling.UNCHANGED,
)
# Output path templates and the regexes that extract their numeric components.
_BLOCK_FILE = "tenant_%d/block_%d.csv"
_BLOCK_NUMBER = r"/block_(\d+)\.csv\z"
_PAGE_FILE = "tenant_%d/run_%d_page_%d.csv"
_PAGE_NUMBERS = r"/tenant_(-?\d+)/run_(-?\d+)_page_(\d+)\.csv\z"


def write_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export pass-through report payloads as JSON Lines, partitioned by report, and return the exported rows.

    Writes one line per successful run, with the payload nested so that it round-trips losslessly. A rerun publishes a
    new directory that replaces the previous one.
    """
    reports = STANDARD_CATALOG.handled_as(*_PASS_THROUGH_HANDLINGS)
    landed = read_landed_responses(spark, data_dir, *reports.names).counted()
    valid_pages = landed.good_pages(payload=reports.per_handling(payload_text))
    store = Store(spark, out_dir).publish(
        {PAYLOADS: valid_pages.select("run_id", "report", "payload")}
    )
    value = Json(col("value"))
    member_count = ifnull(value.length, value.key_count)
    return (
        store.read(PAYLOADS.name)
        .withColumn(
            "value", coalesce(try_parse_json("payload"), parse_large_json("payload"))
        )
        .select(
            "run_id",
            "report",
            value.kind.alias("payload_kind"),
            member_count.alias("member_count"),
            "payload",
        )
    )


def flatten_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten pass-through report payloads into paths and values that can be queried without a schema.

    Writes ``leaves``, partitioned by report, with one row per successful run and leaf, e.g. ``/0/Semanas/2/Importe``.
    """
    reports = STANDARD_CATALOG.handled_as(*_PASS_THROUGH_HANDLINGS)
    uses_data = reports.per_handling(
        lambda handling: read_payload(handling, lambda value: lit(value is DATA))
    )
    landed = read_landed_responses(spark, data_dir, *reports.names)
    pages = landed.counted().pages(nodes=payload_nodes(uses_data))
    # Each task sorts all of its leaf rows by report before writing them.
    valid_pages = good_pages(
        pages.repartition(landed.tasks_to_expand(), "run_id"), landed.catalog
    )
    # Single-row reports wrap ``data`` in a one-element array, using null when ``data`` is missing.
    is_wrapped = reports.report_is(
        lambda report: report.handling is Handling.SINGLE_ROW
    )
    null_nodes = expr("array(named_struct('path', '', 'value', parse_json('null')))")
    payloads = valid_pages.withColumn(
        "nodes",
        when(is_wrapped & (size("nodes") == 0), null_nodes).otherwise(col("nodes")),
    )
    path = concat(when(is_wrapped, "/0").otherwise(""), "path")
    leaves = flatten(payloads, ["run_id", "report"]).withColumn("path", path)
    stored = Store(spark, out_dir).publish({LEAVES: leaves}).read(LEAVES.name)
    return stored.select(
        "run_id", "path", "report", "kind", "text_value", "number_value", "flag_value"
    )


def write_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each paginated run as a nested bundle or an error object, and return the bundles of successful runs.

    A bundle contains the last page's totals and ``files``, with one entry per page holding its fields as received.
    Use ``sinks.bundles.find_bundle`` to look up a bundle by run id.
    """
    store = Store(spark, out_dir)
    publish_bundles(
        build_bundles(read_landed_responses(spark, data_dir, *PAGED_REPORTS)), store
    )
    files = from_json(
        "bundle", "files array<struct<data: variant>>", LARGE_JSON_OPTIONS
    ).files
    return (
        store.read(BUNDLES.name)
        .where("success")
        .withColumn(
            "sizes",
            transform(files, lambda file: records_in(Json(file.data)).cast("string")),
        )
        .withColumns(
            {"file_count": size("sizes"), "block_sizes": array_join("sizes", ",")}
        )
        .select("run_id", "report", "file_count", "block_sizes", "bundle")
    )


def write_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every run of every report as a complete client reply, so existing workbooks work unchanged.

    Successful runs have status 200 and a matrix, directory, bundle or payload. Failed or unanswered runs have status
    500 and an error object. Writes ``replies`` as JSON Lines, partitioned by report, and returns one row per line.
    """
    replies = build_replies(
        read_landed_responses(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
    )
    return Store(spark, out_dir).publish({REPLIES: replies}).read(REPLIES.name)


def write_chunk_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each tenant's current paginated extracts as one CSV per non-empty page, and return one row per file.

    Pages are written to ``REPORT/tenant_T/run_R_page_P.csv``. The ``manifest`` also lists empty pages.
    Each execution publishes a new directory, so no files from older snapshots are included.
    """
    landed = read_landed_with_fields(spark, data_dir, *PAGED_REPORTS)
    store = Store(spark, out_dir)
    relative_path = format_string(_PAGE_FILE, "tenant_id", "run_id", "page_no")
    current_pages = landed.current_pages().select(
        *PAGE_KEY, *VALIDATION_COLUMNS, relative_path.alias(FILE), "parsed"
    )
    with cached(current_pages) as pages, store.load(FULL) as load:
        path = when(
            col("record_count") > 0, concat_ws("/", lit(load.path), "report", FILE)
        )
        outputs = {
            MANIFEST: pages.select(
                *PAGE_KEY, "chunk", "count", "record_count", path.alias("path")
            )
        }
        for report in landed.catalog.names:
            records = typed_records(
                pages.where(col("report") == report),
                landed.catalog.only(report),
                [FILE],
            )
            outputs[Table(report, "csv")] = records.withColumnRenamed("pos", LINE)
        load.write(outputs)
    return reduce(
        DataFrame.union,
        (_summarize_page_files(store, report) for report in landed.catalog),
    )


def export_table_in_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_size: int = CHUNK_SIZE,
    blocks_per_wave: int = 50_000,
) -> DataFrame:
    """Export each tenant's order lines in date order as CSVs of ``chunk_size`` rows, and return one row per file.

    The chunked table is persisted first, then files are written in batches (``wave``). ``manifest`` and ``summary``
    are written last to signal to clients that the export is complete. A rerun after an interruption reuses the
    chunked table and completed batches; a rerun after a complete export starts a new one.
    """
    lines = read_table(spark, data_dir, "order_lines")
    store = Store(spark, out_dir)
    if (
        CHUNKED_LINES.name not in store.table_names()
        or MANIFEST.name in store.table_names()
    ):
        store.publish(
            {CHUNKED_LINES: _split_into_blocks(lines, chunk_size, blocks_per_wave)}
        )
    chunked = store.read(CHUNKED_LINES.name)
    file_columns = format_string(_BLOCK_FILE, "tenant_id", "chunk").alias(FILE), col(
        "pos"
    ).alias(LINE)
    for batch_id in range((chunked.agg(F.max("wave")).first()[0] or 0) + 1):
        if f"wave-{batch_id}" not in store.load_names():
            with store.load(f"wave-{batch_id}") as load:
                load.write(
                    {
                        BLOCKS: chunked.where(col("wave") == batch_id).select(
                            *lines.columns, *file_columns
                        )
                    }
                )
    with store.load("manifest") as load:
        load.write({MANIFEST: _summarize_block_files(store)})
        totals = F.sum("row_count").alias("totalRecords"), F.max("chunk").alias(
            "totalChunks"
        )
        load.write(
            {SUMMARY: load.read(MANIFEST.name).groupBy("tenant_id").agg(*totals)}
        )
    files = (
        store.read(MANIFEST.name)
        .drop("path")
        .join(store.read(SUMMARY.name), "tenant_id")
    )
    return files.withColumn("hasNextChunk", col("chunk") < col("totalChunks"))


def _split_into_blocks(
    lines: DataFrame, chunk_size: int, blocks_per_wave: int
) -> DataFrame:
    num_batches = math.ceil((lines.count() + 1) / (chunk_size * blocks_per_wave))
    chunked = assign_chunks(
        lines, [asc_nulls_last("doc_date"), "line_id"], chunk_size, keys=["tenant_id"]
    )
    batched = chunked.withColumn(
        "wave", pmod(F.hash("tenant_id", "chunk"), lit(num_batches))
    )
    # Without rebalancing, every task would write a small file to every ``wave`` partition.
    return batched.hint("rebalance", "wave") if num_batches > 1 else batched


def _summarize_page_files(store: Store, report: Report) -> DataFrame:
    record_id = ifnull(column(report.record_id.name), lit(""))
    return (
        store.read(report.name)
        .groupBy(col(FILE).alias("path"))
        .agg(
            count("*").alias("row_count"),
            min_by(record_id, LINE).alias("first_id"),
            max_by(record_id, LINE).alias("last_id"),
        )
        .select(
            _extract_path_number(_PAGE_NUMBERS, 2).alias("run_id"),
            _extract_path_number(_PAGE_NUMBERS, 3).cast("int").alias("page_no"),
            _extract_path_number(_PAGE_NUMBERS, 1).alias("tenant_id"),
            lit(report.name).alias("report"),
            "row_count",
            "first_id",
            "last_id",
            "path",
        )
    )


def _summarize_block_files(store: Store) -> DataFrame:
    metrics = {
        "row_count": count("*"),
        "first_line_id": min_by("line_id", LINE),
        "last_line_id": max_by("line_id", LINE),
        "memo_bytes": zeroifnull(F.sum(octet_length("memo"))),
    }
    return (
        store.read(BLOCKS.name)
        .groupBy("tenant_id", col(FILE).alias("path"))
        .agg(*alias_columns(metrics))
        .select(
            "tenant_id",
            _extract_path_number(_BLOCK_NUMBER, 1).cast("int").alias("chunk"),
            "path",
            *metrics,
        )
    )


def _extract_path_number(pattern: str, group: int) -> Column:
    return regexp_extract("path", pattern, group).cast("bigint")
