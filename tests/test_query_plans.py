"""Tests for physical plan properties that let jobs scale to large and skewed input."""

import contextlib
import io
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, input_file_name, lit, sequence

from reportloom import Store, session
from reportloom.analytics.health import compute_freshness
from reportloom.operators.columns import with_scope
from reportloom.plans import (
    exports,
    flat_extract,
    health,
    incremental,
    inspection,
    landing,
    ledger,
    master_data,
    paged_runs,
    quality,
    sales,
    scans,
)
from reportloom.plans.refresh import refresh_all_reports
from reportloom.sinks.formats import Table
from reportloom.sources.tables import (
    read_landed_with_fields,
    read_landed_responses,
    read_table,
)
from reportloom.sources.transport import ReplayTransport
from reportloom.streaming import answers, latest
from tests.brute_force import analysis, ingestion
from tests.brute_force.model import Tables
from tests.compare import assert_rows
from tests.samples import page, write_table
from tests.test_sources import scanner

# Low thresholds so that adaptive query execution (AQE) treats a few thousand rows like gigabytes of data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16k",
}


def plan_of(frame):
    """Return the current physical plan. Subqueries also print an initial plan, so strip only the last (top-level) one."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain()
    return stdout.getvalue().rsplit("== Initial Plan ==", 1)[0]


def shuffled_columns(frame):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", stdout.getvalue()))
        )
    )


@pytest.fixture(autouse=True)
def unabridged_plans(with_settings):
    with_settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (inspection.decode_responses, 1),
        (inspection.check_success, 1),
        (inspection.union_pages, 2),
        (ledger.ledger_unbalanced_entries, 1),
        (paged_runs.run_summary, 2),
        (paged_runs.paging_audit, 2),
        (quality.schema_drift, 3),
    ],
)
def test_responses_are_scanned_and_parsed_once(spark, odd, job, shuffles):
    plan = plan_of(job(spark, odd.folder))
    assert (
        plan.count("FileScan"),
        plan.count("parseJson"),
        plan.count("Exchange"),
    ) == (1, 1, shuffles)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        paged_runs.chunk_manifest,
        paged_runs.trim_pages,
        paged_runs.paging_audit,
        quality.schema_drift,
    ],
)
def test_metadata_only_jobs_do_not_shuffle_response_bodies(spark, odd, job):
    shuffled_cols = shuffled_columns(job(spark, odd.folder))
    assert "run_id" in shuffled_cols and not shuffled_cols & {"body", "parsed"}


def test_pages_are_deduplicated_before_shuffle(spark, odd):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        plan_of(read_landed_responses(spark, odd.folder).pages()),
    )


@pytest.mark.parametrize("job", [inspection.union_pages, ledger.ledger_trial_balance])
def test_jobs_that_retain_payloads_deduplicate_before_parsing(spark, odd, job):
    post_shuffle_plan, _, pre_shuffle_plan = plan_of(job(spark, odd.folder)).rpartition(
        "Exchange"
    )
    assert "Partial" in pre_shuffle_plan and "parseJson" not in pre_shuffle_plan
    assert post_shuffle_plan.count("parseJson") == 1


def test_filters_and_projections_are_pushed_down(spark, odd):
    assert "EqualTo(report,partners)" in plan_of(
        inspection.count_records(spark, odd.folder)
    )
    assert "body" not in plan_of(health.latency_percentiles(spark, odd.folder))
    cleaning_plan = plan_of(flat_extract.clean_columns(spark, odd.folder))
    assert "EqualTo(subsidiary,2)" in cleaning_plan and "Exchange" not in cleaning_plan


@pytest.mark.parametrize(
    ("subsidiary", "pushed"),
    [("3", "EqualTo(subsidiary,3)"), (None, "Or(IsNull(subsidiary),")],
)
def test_subsidiary_filter_is_pushed_down(spark, odd, subsidiary, pushed):
    assert pushed in plan_of(
        read_landed_responses(spark, odd.folder, "cash_inflow")
        .for_subsidiary(subsidiary)
        .counted()
        .pages()
    )


@pytest.mark.parametrize(
    ("job", "loads"),
    [
        (refresh_all_reports, 1),
        (master_data.snapshot_changes, 1),
        (master_data.partner_history, 1),
        (master_data.customers_upsert, 2),
        (sales.funnel_stage_moves, 1),
    ],
)
def test_multi_step_jobs_parse_each_response_once(
    spark, sample, tmp_path, monkeypatch, job, loads
):
    df_class, computed_dfs = type(spark.range(0)), []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "write", property(lambda df: computed_dfs.append(df) or write(df))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: computed_dfs.append(df) or checkpoint(df)
    )
    computed_dfs.append(job(spark, sample.save(tmp_path)))
    assert (
        sum(
            df._jdf.queryExecution().analyzed().toString().count("parse_json(")
            for df in computed_dfs
        )
        == loads
    )


def test_build_answers_parses_each_response_once(spark, odd):
    landed = read_landed_responses(spark, odd.folder)
    requests_df = read_table(spark, odd.folder, "report_requests")
    fetched_df = landed.counted().responses.withColumn("ending", lit("reply"))
    for report in ("customers", "cash_inflow", "sales_orders"):
        assert (
            plan_of(
                answers.build_answers(
                    fetched_df, requests_df, landed.catalog.only(report)
                )
            ).count("parseJson")
            == 1
        )


def test_batched_fetch_parses_only_paginated_responses_in_one_pass(
    spark, odd, odd_rows
):
    batch_size = len(odd_rows.requests) // 2 + 1
    batched_scanner = scanner(
        ReplayTransport(read_table(spark, odd.folder, "responses")),
        calls_per_wave=batch_size,
    )
    pages_df = scans.fetch_live_reports(spark, odd.folder, scanner=batched_scanner)
    _, parse_input_plan = plan_of(pages_df).split("parseJson")
    partition_filters = re.search(r"PartitionFilters: \[.*?\]", parse_input_plan)[0]
    assert (
        "customers" in partition_filters
        and "NOT" not in partition_filters
        and "partners" not in partition_filters
    )
    assert_rows(pages_df, ingestion.fetch_live_reports(odd))


def test_appended_loads_are_read_in_one_scan(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = Table("t", partition_by=("part",))
    for start, stop in ((0, 3), (3, 3), (3, 4)):
        with store.load("more") as load:
            load.write(
                {
                    table: spark.range(start, stop).selectExpr(
                        "concat('0', id % 2) AS part", "id"
                    )
                }
            )
    assert plan_of(store.read("t")).count("FileScan") == 1
    assert_rows(store.read("t"), [("00", 0), ("01", 1), ("00", 2), ("01", 3)])
    assert_rows(store.read("t", col("part") == "01"), [("01", 1), ("01", 3)])


def test_collect_errors_does_not_cache_or_parse_valid_responses(
    spark, odd, monkeypatch
):
    plans, original_publish = [], Store.publish

    def publish_spy(store, outputs):
        plans.extend(map(plan_of, outputs.values()))
        return original_publish(store, outputs)

    monkeypatch.setattr(Store, "publish", publish_spy)
    inspection.collect_errors(spark, odd.folder)
    assert len(plans) == 2 and not re.search(
        "InMemoryTableScan|parseJson", " ".join(plans)
    )


def test_keyed_table_read_shuffles_only_keys_of_newer_loads(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = Table("t", key=("id",))
    for row_count in (1000, 10, 5):
        with store.load("more") as load:
            load.write(
                {
                    table: spark.range(row_count).selectExpr(
                        "id", f"{row_count} AS content"
                    )
                }
            )
    assert "Window" not in plan_of(
        store.read("t")
    ) and "content" not in shuffled_columns(store.read("t"))
    assert dict(store.read("t").groupBy("content").count().collect()) == {
        1000: 990,
        10: 5,
        5: 5,
    }


@pytest.mark.parametrize(
    ("keep", "table"),
    [
        (latest.partner_directory, latest.DIRECTORIES),
        (latest.cash_inflow_cells, latest.CELLS),
    ],
)
def test_batch_read_prunes_partitions_by_tenant_bucket(
    spark, sample, tmp_path, keep, table
):
    for tenant_id, report in product(range(4), ("partners", "cash_inflow")):
        sample.run(report, {"periods": [{"2026-01-05": {}}]}, tenant_id=tenant_id)
    store = Store(spark, tmp_path / "out")
    with store.load("batch") as load:
        keep(read_table(spark, sample.save(tmp_path), "responses"), store, load)
    for stored_table in (table, latest.ATTEMPTS):
        tenant_df = latest.read_tenant_rows(
            store, stored_table, store.read(table.name).where("tenant_id = 2")
        )
        assert tenant_df.count() == 1 and re.search(
            r"PartitionFilters: \[.*bucket#\d+ = \d+", plan_of(tenant_df)
        )


def rows_scanned_since(spark, first_execution_id, path):
    """Count the rows scanned from files under ``path`` since ``first_execution_id``, using Spark SQL metrics."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_count = 0
    converters = spark._jvm.scala.jdk.javaapi.CollectionConverters
    for execution_id in range(first_execution_id, next_execution_id(spark)):
        metric_values = {
            entry._1(): entry._2()
            for entry in converters.asJava(
                status_store.executionMetrics(execution_id).toSeq()
            )
        }
        nodes = [
            node
            for node in converters.asJava(
                status_store.planGraph(execution_id).allNodes()
            )
            if path in node.desc()
        ]
        metrics = (
            metric
            for node in nodes
            if "Scan" in node.name()
            for metric in converters.asJava(node.metrics())
        )
        metric_ids = {
            metric.accumulatorId()
            for metric in metrics
            if metric.name() == "number of output rows"
        }
        row_count += sum(
            int(metric_values.get(metric_id, "0").replace(",", ""))
            for metric_id in metric_ids
        )
    return row_count


def next_execution_id(spark):
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .executionId()
        + 1
    )


@pytest.mark.parametrize(
    ("keep", "table", "report"),
    [
        (latest.partner_directory, latest.DIRECTORIES, "partners"),
        (latest.cash_inflow_cells, latest.CELLS, "cash_inflow"),
    ],
)
def test_batch_with_few_tenants_scans_small_fraction_of_rows(
    spark, sample, tmp_path, with_settings, keep, table, report
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    tenant_count = 100_000
    store = Store(spark, tmp_path / "out")
    sample.run(report, {"periods": [{"2026-01-05": {}}]})
    seed_df = read_table(spark, sample.save(tmp_path), "responses")

    def apply_batch(name, step, id_offset):
        batch_df = seed_df.withColumn(
            "tenant_id",
            explode(sequence(lit(1).cast("long"), lit(tenant_count), lit(step))),
        )
        with store.load(name) as load:
            keep(
                batch_df.withColumns(
                    dict.fromkeys(
                        ("run_id", "response_id"), batch_df.tenant_id + id_offset
                    )
                ),
                store,
                load,
            )
        return load

    initial_load = apply_batch("all", 1, 0)
    first_execution_id = next_execution_id(spark)
    assert apply_batch("few", 500, tenant_count).read(table.name).count() == 200
    stored_count = (
        initial_load.read(table.name).count()
        + initial_load.read(latest.ATTEMPTS.name).count()
    )
    scanned_count = (
        rows_scanned_since(spark, first_execution_id, initial_load.path) - stored_count
    )
    assert (
        stored_count == 2 * tenant_count and 400 <= scanned_count < 0.05 * stored_count
    )


def test_load_scans_attempts_once_and_stored_state_scans_records_once(
    spark, sample, tmp_path
):
    for _ in range(10):
        sample.run("customers", page([{}] * 50))
    landed = read_landed_with_fields(spark, sample.save(tmp_path), "customers")
    store = Store(spark, tmp_path / "out")
    first_execution_id = next_execution_id(spark)
    first_load = incremental.apply_load(store, landed, "first")
    attempts_scanned = rows_scanned_since(
        spark, first_execution_id, first_load.folder("attempts")
    )
    second_load = incremental.apply_load(store, landed, "again")
    assert_rows(
        incremental.stored_state(store, landed.catalog).select("stored_records"),
        [(50,)] * 10,
    )
    assert (
        attempts_scanned,
        rows_scanned_since(spark, first_execution_id, second_load.folder("customers")),
    ) == (10, 500)


@pytest.mark.parametrize("calls_per_wave", [None, 5])
def test_fetch_reads_requests_once(spark, sample, tmp_path, calls_per_wave):
    for _ in range(10):
        sample.run("partners", {})
    responses_df = read_table(spark, sample.save(tmp_path), "responses")
    replay_scanner = scanner(
        ReplayTransport(responses_df), calls_per_wave=calls_per_wave
    )
    run_count = responses_df.count()
    first_execution_id = next_execution_id(spark)
    assert (
        scans.fetch_live_reports(spark, str(tmp_path), scanner=replay_scanner)
        .where("status = 200")
        .count()
        == run_count
    )
    assert (
        rows_scanned_since(
            spark, first_execution_id, f"{tmp_path}/report_requests.parquet"
        )
        == run_count
    )


def test_late_arriving_row_does_not_read_all_intervening_history(spark, tmp_path):
    daily_df = spark.range(100).selectExpr(
        "id", "timestamp_ntz'2026-01-01' + make_dt_interval(int(id)) AS at"
    )
    store = Store(spark, tmp_path).publish({Table("t"): daily_df})
    result_df = store.read_during("t", daily_df.where("id = 3 OR id >= 60"), "at")
    assert {row.id for row in result_df.collect()} == {3, *range(60, 100)}


def test_partitions_are_pruned_by_report_and_subsidiary_across_loads(
    spark, sample, tmp_path
):
    for name in ("first", "second"):
        sample.run("cash_inflow", {}, subsidiary="3")
        landing.land_responses(spark, sample.save(tmp_path / name), tmp_path / "out")
    plan = plan_of(
        landing.read_landing(
            Store(spark, tmp_path / "out"), "cash_inflow", "3"
        ).responses
    )
    partition_filters = re.findall(r"PartitionFilters: \[.*?\]", plan)
    assert len(partition_filters) == plan.count("FileScan") == 3
    assert all(
        "= s3)" in predicate and "= cash_inflow)" in predicate
        for predicate in partition_filters
    )


def test_batch_time_range_filter_is_pushed_down(spark, sample, tmp_path):
    store = Store(spark, tmp_path / "out")
    for name in ("first", "second"):
        sample.run("partners", {})
        landing.land_responses(spark, sample.save(tmp_path / name), store.root)
    write_table(tmp_path / "batch.parquet", "responses", sample.responses[1:])
    recent_df = store.read_during(
        "responses", spark.read.parquet(f"{tmp_path}/batch.parquet"), "requested_at"
    )
    assert [row.run_id for row in recent_df.collect()] == [2]
    plan = plan_of(recent_df)
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(requested_at", plan))
        == plan.count("FileScan")
        == 3
    )


def test_skew_join_splits_run_with_most_attempts(
    spark, sample, tmp_path, with_settings
):
    skewed_run = sample.run("customers")
    for attempt in range(4000):
        sample.reply(skewed_run, page([], True), page_no=attempt % 300 + 1)
    for _ in range(100):
        sample.run("customers", page([]))
    with_settings(LARGE_DATA_CONF)
    result_df = paged_runs.trim_pages(spark, sample.save(tmp_path))
    assert_rows(result_df, ingestion.trim_pages(Tables(tmp_path)))
    assert "skew=true" in plan_of(result_df)


def test_skew_join_splits_customer_with_most_orders(
    spark, sample, tmp_path, with_settings
):
    sample.run(
        "customers",
        page([{"ID interno": customer_id, "Nombre": "n"} for customer_id in range(50)]),
    )
    for run in range(40):
        orders = [
            {"Núm. de orden": f"{run}-{n}", "Cliente": max(n - 95, 0)}
            for n in range(100)
        ]
        sample.run("sales_orders", {"data": orders})
    with_settings(LARGE_DATA_CONF)
    result_df = sales.orders_with_customer_as_of(spark, sample.save(tmp_path))
    assert_rows(result_df, analysis.orders_with_customer_as_of(Tables(tmp_path)))
    assert "skew=true" in plan_of(result_df)


def test_skew_join_splits_series_with_most_requests(
    spark, sample, tmp_path, with_settings
):
    for i in range(6000):
        sample.run("partners", *[{}] * (i % 7 > 0), tenant_id=max(i - 5900, 0))
    with_settings(LARGE_DATA_CONF)
    landed = read_landed_responses(spark, sample.save(tmp_path))
    result_df = compute_freshness(
        with_scope(read_table(spark, tmp_path, "report_requests"), landed.catalog),
        landed.snapshots(),
    )
    assert_rows(result_df, analysis.report_freshness(Tables(tmp_path)))
    assert "skew=true" in plan_of(result_df)


def max_rows_per_file(df):
    return (
        df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("runs", [100, 400])
def test_task_size_stays_bounded_as_matrix_count_grows(
    spark, sample, tmp_path, monkeypatch, runs
):
    monkeypatch.setattr(
        "reportloom.operators.landed.MOST_BYTES_EXPANDED", 4000, raising=False
    )
    for _ in range(runs):
        sample.run(
            "cash_inflow",
            {"periods": [{f"2026-01-{day:02}": {}} for day in range(1, 11)]},
        )
    replies_df = exports.write_replies(spark, sample.save(tmp_path))
    assert (
        replies_df.where("status = 200").count() == runs
        and max_rows_per_file(replies_df) <= 40
    )


@pytest.mark.parametrize("runs", [100, 400])
def test_flatten_task_size_stays_bounded_as_payload_count_grows(
    spark, sample, tmp_path, monkeypatch, runs
):
    monkeypatch.setattr(
        "reportloom.operators.landed.MOST_BYTES_EXPANDED", 3000, raising=False
    )
    for _ in range(runs):
        sample.run("sales_orders", {"data": list(range(50))})
    flattened_df = exports.flatten_payloads(spark, sample.save(tmp_path))
    assert (
        flattened_df.count() == 50 * runs and max_rows_per_file(flattened_df) <= 50 * 40
    )


def test_run_ids_are_broadcast_only_below_size_threshold(spark, odd, monkeypatch):
    customers = read_landed_responses(spark, odd.folder, "customers")
    expected = [
        (response.response_id,)
        for run in odd.current("customers")
        for response in run.pages
    ]
    for max_bytes, join_strategy in (
        (80_000, "BroadcastHashJoin"),
        (240, "SortMergeJoin"),
    ):
        monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", max_bytes)
        pages_df = customers.current_pages().select("response_id")
        assert_rows(pages_df, expected)
        assert join_strategy in plan_of(pages_df)


def test_can_broadcast_rejects_variable_width_types(spark):
    with pytest.raises(TypeError, match="string"):
        session.can_broadcast(
            spark.range(1).selectExpr("struct(id, string(id)) AS key")
        )
