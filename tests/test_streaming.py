"""Tests for streaming jobs with out-of-order, duplicate and late rows, including recovery after an interruption."""

import json
from datetime import timedelta
from functools import partial

import pytest

from reportloom import Store
from reportloom.sources.tables import read_table
from reportloom.sources.transport import ReplayTransport
from reportloom.streaming import answers, jobs, latest, monitoring
from tests.brute_force import analysis, ingestion
from tests.compare import assert_rows, collect_sorted_rows
from tests.samples import COLUMNS, write_table
from tests.test_sources import (
    make_slow_transport,
    make_echo_transport,
    scanner,
    write_slow_feed_sample,
)

STREAMS = {
    jobs.stream_assemble_runs: (
        lambda store: store.read("run_states"),
        analysis.run_states,
    ),
    jobs.stream_partner_directory: (latest.read_directory, analysis.partner_directory),
    jobs.stream_cash_inflow_cells: (latest.read_cells, analysis.cash_inflow_cells),
    jobs.stream_hourly_health: (
        lambda store: store.read("hours"),
        analysis.hourly_health,
    ),
    jobs.stream_unanswered_requests: (monitoring.read_alerts, analysis.alerts),
}
ERROR_TRACKING_STREAMS = {
    jobs.stream_partner_directory: "partners",
    jobs.stream_cash_inflow_cells: "cash_inflow",
}


class StreamHarness:
    """Write input files to a source folder and restart a streaming job to process them."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.drops = 0

    def drop(self, responses=(), requests=()):
        self.drops += 1
        for name, rows in {"responses": responses, "report_requests": requests}.items():
            write_table(
                self.folder / f"{name}.parquet" / f"{self.drops}.parquet",
                name,
                list(rows),
            )
        return self

    def run(self):
        self.job(
            self.spark, str(self.folder), str(self.folder / "out"), files_per_batch=1
        ).awaitTermination()
        return Store(self.spark, self.folder / "out")


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result_after_restart(
    spark, odd, odd_rows, tmp_path, stopping_at, job
):
    harness = StreamHarness(spark, tmp_path, job)
    for offset in range(3):
        harness.drop(odd_rows.responses[offset::3], odd_rows.requests[offset::3])
    with stopping_at("batch-1"):
        harness.run()
    store, (read_result, compute_expected) = harness.run(), STREAMS[job]
    assert store.load_names() == ["batch-0", "batch-1", "batch-2"]
    assert_rows(read_result(store), compute_expected(odd))
    if job in ERROR_TRACKING_STREAMS:
        expected_errors = [
            (run.run_id, run.code)
            for run in odd.answered(ERROR_TRACKING_STREAMS[job])
            if run.code
        ]
        assert_rows(store.read("errors").select("run_id", "code"), expected_errors)


def test_attempts_are_written_exactly_once_across_restarts_and_batch_replay(
    spark, odd, odd_rows, tmp_path
):
    harness = StreamHarness(spark, tmp_path, jobs.stream_land_responses)
    harness.drop(odd_rows.responses[0::3]).drop(odd_rows.responses[1::3]).run()
    # Simulate a crash after the second batch's files were written but before they were committed.
    for log_dir in ("_checkpoint/commits", "responses.parquet/_spark_metadata"):
        for file_name in ("1", ".1.crc"):
            (tmp_path / "out" / log_dir / file_name).unlink(missing_ok=file_name != "1")
    harness.drop(odd_rows.responses[2::3]).run()
    harness.drop(odd_rows.responses[::7]).run()
    expected = [
        [getattr(attempt, name) for name in COLUMNS["responses"]]
        for attempt in odd.attempts
    ]
    assert_rows(read_table(spark, tmp_path / "out", "responses"), expected)
    assert (tmp_path / "out/responses.parquet/report=partners").is_dir()


def test_requests_are_answered_exactly_once_after_restart(
    spark, odd, odd_rows, sample, tmp_path, stopping_at
):
    sample.save(tmp_path, without=["responses", "report_requests"])
    replay_scanner = scanner(
        ReplayTransport(read_table(spark, odd.folder, "responses"))
    )
    harness = StreamHarness(
        spark, tmp_path, partial(jobs.stream_answer_requests, scanner=replay_scanner)
    )
    harness.drop(requests=odd_rows.requests[1::2]).drop(
        requests=odd_rows.requests[::2] + odd_rows.requests[:9]
    )
    with stopping_at("batch-1"):
        harness.run()
    store = harness.run()
    assert_rows(answers.read_answers(store), ingestion.answers(odd))
    run_id = odd_rows.requests[0]["run_id"]
    assert collect_sorted_rows(answers.find_answer(store, run_id), "run_id") == [
        (run_id,)
    ]


def test_published_run_is_not_refetched(spark, sample, tmp_path):
    sample.save(tmp_path, without=["responses", "report_requests"])
    first_run = sample.run("region_sales")
    second_run = sample.run("region_sales")
    # Each batch runs in a single task, and only its first API call can succeed.
    flaky_scanner = scanner(make_echo_transport(statuses=[200, 500]), max_in_flight=1)
    harness = StreamHarness(
        spark, tmp_path, partial(jobs.stream_answer_requests, scanner=flaky_scanner)
    )
    store = (
        harness.drop(requests=[first_run]).drop(requests=[first_run, second_run]).run()
    )
    assert collect_sorted_rows(answers.read_answers(store), "run_id", "status") == [
        (1, 200),
        (2, 200),
    ]


def test_request_stream_reads_each_batch_once_and_handles_duplicates_nulls_and_empty_input(
    spark, sample, tmp_path
):
    valid = sample.run("region_sales", [1])
    null_body = sample.run("region_sales", None)
    unanswered = sample.run("customers")
    folder = sample.save(tmp_path, without=["report_requests"])
    replay_scanner = scanner(ReplayTransport(read_table(spark, folder, "responses")))
    input_row_counts = []
    with_nulls = [
        unanswered | {"requested_at": None},
        valid | {"run_id": None},
        valid | {"run_id": 4, "report": None},
    ]
    for i, requests in enumerate([[valid, valid], [valid, null_body, *with_nulls], []]):
        write_table(
            tmp_path / f"report_requests.parquet/{i}.parquet",
            "report_requests",
            requests,
        )
        query = jobs.stream_answer_requests(
            spark, folder, f"{folder}/out", scanner=replay_scanner
        )
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    answers_df = answers.read_answers(Store(spark, f"{folder}/out")).select(
        "run_id", "code"
    )
    assert_rows(
        answers_df,
        [(1, None), (2, "invalid_json"), (3, "missing_page"), (None, "missing_page")],
    )
    assert input_row_counts == [2, 5, 0]


def test_slow_feed_is_reported_as_timeout(spark, sample, tmp_path):
    folder = write_slow_feed_sample(sample, tmp_path)
    jobs.stream_answer_requests(
        spark, folder, f"{folder}/out", scanner=scanner(make_slow_transport())
    ).awaitTermination()
    timeout_row, success_row = collect_sorted_rows(
        answers.read_answers(Store(spark, f"{folder}/out"))
    )
    assert (
        timeout_row[2:6] == ("timeout", 500, 1, 0)
        and "within 1000 ms" in json.loads(timeout_row[6])["error"]
    )
    assert success_row[2:] == (None, 200, 1, 1, "[1]")


def test_batch_replay_after_committed_load_is_idempotent(spark, sample, tmp_path):
    sample.run("partners", {})
    harness = StreamHarness(spark, tmp_path, jobs.stream_hourly_health).drop(
        sample.responses
    )
    harness.run()
    for commit_file in (tmp_path / "out/_checkpoint/commits").iterdir():
        commit_file.unlink()
    assert collect_sorted_rows(harness.run().read("hours"), "attempts") == [(1,)]


def test_partner_directory_reverts_to_previous_run_when_latest_fails(
    spark, sample, tmp_path
):
    harness = StreamHarness(spark, tmp_path, jobs.stream_partner_directory)
    older_run, newer_run = (
        sample.run("partners", {"data": [{"ID": name}]}) for name in ("older", "newer")
    )
    steps = [
        (sample.responses[1], [("newer",)]),
        (sample.responses[0], [("newer",)]),
        (sample.reply(newer_run, "", status=500), [("older",)]),
        (sample.reply(older_run, "{"), []),
    ]
    for response, expected in steps:
        assert (
            collect_sorted_rows(
                latest.read_directory(harness.drop([response]).run()), "id"
            )
            == expected
        )


def test_on_time_response_ingested_late_clears_alert(spark, sample, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.stream_unanswered_requests)
    run = sample.run("partners")
    assert collect_sorted_rows(
        harness.drop(requests=[run]).run().read("alerts"), "verdict"
    ) == [("unanswered",)]
    assert collect_sorted_rows(
        harness.drop([sample.reply(run, "", after=601)]).run().read("alerts"), "verdict"
    ) == [("slow",)]
    assert (
        collect_sorted_rows(
            harness.drop([sample.reply(run, "", after=600)]).run().read("alerts")
        )
        == []
    )


def test_alert_is_visible_only_after_deadline(spark, sample, tmp_path):
    run = sample.run("partners")
    store = (
        StreamHarness(spark, tmp_path, jobs.stream_unanswered_requests)
        .drop(requests=[run])
        .run()
    )
    as_of_times = [
        run["requested_at"] + timedelta(seconds=seconds) for seconds in (600, 601)
    ]
    assert [monitoring.read_alerts(store, as_of).count() for as_of in as_of_times] == [
        0,
        1,
    ]
