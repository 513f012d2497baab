"""Tests for API scans and the feed reader. No sockets are opened, and all credentials and URLs are fake."""

import base64
import email
import hashlib
import hmac
import io
import json
import re
import sys
import threading
import time
from types import SimpleNamespace
from urllib.parse import parse_qsl, unquote, urlsplit

import pyarrow as pa
import pytest
import requests
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import StorageLevel, TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, struct, to_json

from reportloom import Store
from reportloom.operators.envelope import MAX_DEPTH
from reportloom.plans import scans
from reportloom.plans.health import request_stale_reports
from reportloom.plans.paged_runs import refetch_plan
from reportloom.plans.refresh import refresh_all_reports
from reportloom.session import cached
from reportloom.sources import feed_files, fetch, oauth
from reportloom.sources.feed_files import read_feed_folder
from reportloom.sources.oauth import Credentials
from reportloom.sources.scan import Scanner, plan_api_calls
from reportloom.sources.tables import read_table
from reportloom.sources.transport import (
    HttpTransport,
    ReplayTransport,
    Request,
    _prefilter_responses,
)
from tests.brute_force import ingestion
from tests.compare import assert_rows, collect_sorted_rows
from tests.samples import page, write_table

CREDENTIAL_ENV_VARS = (
    "ACCOUNT_ID",
    "CONSUMER_KEY",
    "CONSUMER_SECRET",
    "TOKEN_ID",
    "TOKEN_SECRET",
)


def scanner(transport, **options):
    def get_credentials(tenant_id):
        return Credentials(f"acct{tenant_id}", "ckey", "c&secret", "tkey", "tsecret")

    return Scanner(transport, get_credentials, **options)


def make_echo_transport(pages=1, announced=None, fail_on=None, statuses=()):
    """Build an HttpTransport whose stub adapter echoes each request, responding with ``statuses`` and then 200."""
    statuses = iter(statuses)

    class EchoAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout=None, **_):
            params = dict(parse_qsl(urlsplit(request.url).query))
            if fail_on and fail_on in request.url:
                raise requests.ConnectionError("refused")
            echo = {
                "url": request.url,
                "headers": dict(request.headers),
                "timeout": timeout,
                "totalChunks": announced,
            }
            echo |= {
                "task": TaskContext.get().partitionId(),
                "hasNextChunk": int(params.get("chunk", pages)) < pages,
            }
            echo["has_library"] = "reportloom" in sys.modules
            response = requests.Response()
            response.status_code, response.raw = next(statuses, 200), io.BytesIO(
                json.dumps(echo).encode("utf-8-sig")
            )
            response.raw._original_response = SimpleNamespace(
                msg=email.message_from_string("Set-Cookie: sid=made-up")
            )
            return response

    def new_session():
        session = requests.Session()
        session.mount("https://", EchoAdapter())
        return session

    return HttpTransport(new_session=new_session)


def make_slow_transport():
    """Build an HttpTransport whose stub adapter simulates the kind of delay named by the request's hostname."""

    class InfiniteStream(io.RawIOBase):
        def __init__(self, pause):
            self.pause = pause

        def read(self, _):
            time.sleep(self.pause)
            return b" "

    class SlowAdapter(requests.adapters.BaseAdapter):
        def send(self, request, **_):
            delay_mode = urlsplit(request.url).hostname.removesuffix(".invalid")
            time.sleep(10 * (delay_mode == "never-starts"))
            response = requests.Response()
            pause = {"trickles": 0.01, "stalls": 10}.get(delay_mode)
            response.status_code, response.raw = 200, (
                InfiniteStream(pause) if pause else io.BytesIO(b"[1]")
            )
            return response

    def new_session():
        session = requests.Session()
        session.mount("https://", SlowAdapter())
        return session

    return HttpTransport(new_session=new_session)


def write_slow_feed_sample(sample, folder):
    """Write two ledger requests with a one-second timeout each. The first request's feed streams indefinitely."""
    for tenant_id in (1, 2):
        sample.run("general_ledger", tenant_id=tenant_id)
    sample.save(folder, without=["report_catalog", "report_requests"])
    feed = {
        "report": "general_ledger",
        "handling": "unchanged",
        "needs_auth": False,
        "takes_subsidiary": False,
    }
    tables = {
        "report_catalog": [
            feed | {"endpoint": "https://prompt.invalid/", "timeout_ms": 1000}
        ],
        "account_endpoints": [
            feed | {"endpoint": "https://trickles.invalid/", "tenant_id": 1}
        ],
        "report_requests": sample.requests,
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet" / "all.parquet", name, rows)
    return str(folder)


def read_echoed_requests(spark, out_dir):
    responses = (
        Store(spark, out_dir).read("responses").orderBy("run_id", "page_no").collect()
    )
    return [(row, json.loads(row.body)) for row in responses if row.body]


@pytest.mark.parametrize(
    "job",
    [
        scans.scan_report,
        scans.scan_paged,
        scans.scan_json_feed,
        scans.fetch_live_reports,
    ],
)
def test_replayed_scan_matches_brute_force(spark, odd, job):
    replay_scanner = scanner(
        ReplayTransport(read_table(spark, odd.folder, "responses"))
    )
    assert_rows(
        job(spark, odd.folder, scanner=replay_scanner),
        getattr(ingestion, job.__name__)(odd),
    )


@pytest.mark.parametrize("prefetch", [False, True])
def test_pagination_follows_every_decodable_page(spark, sample, tmp_path, prefetch):
    nested_json = "[" * (MAX_DEPTH - 1) + "]" * (MAX_DEPTH - 1)
    for flag, data in [
        ("true", "9" * 5000),
        ("9" * 5000, "[]"),
        ("true", nested_json),
        ("true", '"\\ud800"'),
    ]:
        sample.run(
            "customers",
            *(
                f'{{"data": {data}, "hasNextChunk": {has_next}}}'
                for has_next in (flag, "false")
            ),
        )
    folder = sample.save(tmp_path)
    replay_scanner = scanner(
        ReplayTransport(read_table(spark, folder, "responses")), prefetch=prefetch
    )
    pages = collect_sorted_rows(
        scans.scan_paged(spark, folder, scanner=replay_scanner), "page_no", "outcome"
    )
    assert pages == [(1, "more")] * 4 + [(2, "last")] * 4


def test_excessively_nested_page_fails_run_as_invalid_json(spark, sample, tmp_path):
    sample.run(
        "customers",
        '{"hasNextChunk": true, "data": ' + "[" * 200_000 + "]" * 200_000 + "}",
        page([]),
    )
    folder = sample.save(tmp_path)
    pages_df = scans.scan_paged(
        spark,
        folder,
        scanner=scanner(ReplayTransport(read_table(spark, folder, "responses"))),
    )
    assert collect_sorted_rows(pages_df, "page_no", "outcome") == [(1, "invalid_json")]


@pytest.mark.parametrize("manner", ["trickles", "stalls", "never-starts"])
def test_slow_request_times_out_and_next_request_succeeds(manner):
    send = make_slow_transport().connector()()
    start_time = time.monotonic()
    response = send(Request(f"https://{manner}.invalid/", {}, {}, 300, iter(())))
    assert (
        response[:3] == (None, None, "no whole reply within 300 ms")
        and response.elapsed_ms > 300
    )
    assert time.monotonic() - start_time < 2
    assert send(Request("https://prompt.invalid/", {}, {}, 5000, iter(())))[:3] == (
        200,
        "[1]",
        None,
    )


def test_reader_thread_exits_after_timeout():
    threads_before = set(threading.enumerate())
    make_slow_transport().connector()()(
        Request("https://trickles.invalid/", {}, {}, 100, iter(()))
    )
    for thread in set(threading.enumerate()) - threads_before:
        thread.join(5)
        assert not thread.is_alive()


def test_slow_feed_times_out_without_blocking_task(spark, sample, tmp_path):
    folder = write_slow_feed_sample(sample, tmp_path)
    outcomes_df = scans.scan_json_feed(
        spark, folder, scanner=scanner(make_slow_transport(), max_in_flight=1)
    )
    assert collect_sorted_rows(outcomes_df, "run_id", "outcome") == [
        (1, "timeout"),
        (2, "ok"),
    ]


def test_prefetch_preserves_results_regardless_of_reported_page_counts(spark, odd):
    replay_scanner = scanner(
        ReplayTransport(read_table(spark, odd.folder, "responses")), prefetch=True
    )
    assert_rows(
        scans.scan_paged(spark, odd.folder, scanner=replay_scanner),
        ingestion.scan_paged(odd),
    )


def test_prefetch_distributes_run_across_tasks_and_fetches_each_page_once(
    spark, sample, tmp_path
):
    sample.run("customers")
    prefetch_scanner = scanner(
        make_echo_transport(pages=30, announced=20), prefetch=True, max_in_flight=4
    )
    scans.scan_paged(spark, sample.save(tmp_path), tmp_path / "out", prefetch_scanner)
    attempts = read_echoed_requests(spark, tmp_path / "out")
    assert [row.page_no for row, _ in attempts] == list(range(1, 31))
    assert len({echo["task"] for _, echo in attempts}) > 1


def test_signature_base_matches_rfc_example():
    """Check the example from RFC 5849, section 3.4.1.1, adapted to a GET request."""
    url = "http://EXAMPLE.com:80/request?b5=%3D%253D&a3=a&c%40=&a2=r%20b"
    parameters = {
        "c2": "",
        "a3": "2 q",
        "oauth_consumer_key": "9djdj82h48djs9d2",
        "oauth_nonce": "7d8f3e4a",
    }
    assert oauth.signature_base(url, parameters) == (
        "GET&http%3A%2F%2Fexample.com%2Frequest&a2%3Dr%2520b%26a3%3D2%2520q%26a3%3Da%26b5%3D%253D%25253D"
        "%26c%2540%3D%26c2%3D%26oauth_consumer_key%3D9djdj82h48djs9d2%26oauth_nonce%3D7d8f3e4a"
    )


def test_request_signatures_match_sent_url_and_use_unique_nonces(
    spark, sample, tmp_path
):
    subsidiary_by_report = {
        "customers": "5",
        "cash_inflow": "",
        "purchase_orders": " 2&ñ",
        "partners": "5",
    }
    for report, subsidiary in subsidiary_by_report.items():
        sample.run(report, subsidiary=subsidiary)
    sample.run("general_ledger")
    scans.fetch_live_reports(
        spark,
        sample.save(tmp_path),
        tmp_path / "out",
        scanner(make_echo_transport(pages=2)),
    )
    *signed_requests, feed_request = (
        echo for _, echo in read_echoed_requests(spark, tmp_path / "out")
    )

    assert [
        dict(parse_qsl(urlsplit(echo["url"]).query)) for echo in signed_requests
    ] == [
        {"script": "s_customers", "deploy": "d1", "chunkSize": "3900", "chunk": "1"},
        {"script": "s_customers", "deploy": "d1", "chunkSize": "3900", "chunk": "2"},
        {"script": "s_cash_inflow", "deploy": "d1", "subsidiary": "2"},
        {"script": "s_purchase_orders", "deploy": "d1", "subsidiary": " 2&ñ"},
        {"script": "s_partners", "deploy": "d1"},
    ]
    nonces = set()
    for echo in signed_requests:
        auth_params = re.findall(r'(\w+)="([^"]*)"', echo["headers"]["Authorization"])
        header = {key: unquote(value) for key, value in auth_params}
        signature = header.pop("oauth_signature")
        realm = header.pop("realm")
        digest = hmac.new(
            b"c%26secret&tsecret",
            oauth.signature_base(echo["url"], header).encode(),
            hashlib.sha256,
        )
        assert (realm, header["oauth_signature_method"]) == ("acct1", "HMAC-SHA256")
        assert base64.b64decode(signature) == digest.digest()
        nonces.add(header["oauth_nonce"])
    assert len(nonces) == len(signed_requests)
    assert (feed_request["url"], feed_request["timeout"]) == (
        "https://feed.invalid/ledger",
        30,
    )
    assert "Authorization" not in feed_request["headers"]


def test_tenants_in_same_task_use_own_endpoints_without_cookies(
    spark, sample, tmp_path
):
    for tenant_id in (1, 2, 3, 4):
        sample.run("partners", tenant_id=tenant_id)
    overrides = [
        {
            "tenant_id": n,
            "report": "partners",
            "endpoint": f"https://t{n}.invalid/",
            "script_id": f"s{n}",
        }
        for n in (1, 2)
    ]
    write_table(
        tmp_path / "account_endpoints.parquet", "account_endpoints", overrides * 2
    )
    scans.fetch_live_reports(
        spark,
        sample.save(tmp_path),
        tmp_path / "out",
        scanner(make_echo_transport(), max_in_flight=1),
    )
    sent_requests = [echo for _, echo in read_echoed_requests(spark, tmp_path / "out")]
    addresses = [
        "t1.invalid/?script=s1",
        "t2.invalid/?script=s2",
        *["erp.invalid/run?script=s_partners"] * 2,
    ]
    assert [echo["url"] for echo in sent_requests] == [
        f"https://{address}&deploy=d1" for address in addresses
    ]
    for tenant_id, echo in enumerate(sent_requests, 1):
        assert (
            "Cookie" not in echo["headers"]
            and f'realm="acct{tenant_id}"' in echo["headers"]["Authorization"]
        )

    write_table(
        tmp_path / "account_endpoints.parquet",
        "account_endpoints",
        [overrides[0], overrides[1] | {"tenant_id": 1}],
    )
    with pytest.raises(
        Exception, match="tenant 1 has conflicting account settings for partners"
    ):
        scans.fetch_live_reports(
            spark, str(tmp_path), scanner=scanner(make_echo_transport())
        )


def test_resumed_scan_skips_completed_waves(spark, sample, tmp_path, stopping_at):
    for _ in range(30):
        sample.run("customers")
    folder = sample.save(tmp_path)
    batched_scanner = scanner(
        make_echo_transport(pages=2), calls_per_wave=10, max_in_flight=2
    )
    with stopping_at("wave-1"):
        scans.scan_paged(spark, folder, tmp_path / "out", batched_scanner)
    attempts_before = read_echoed_requests(spark, tmp_path / "out")
    assert (
        scans.scan_paged(spark, folder, tmp_path / "out", batched_scanner).count() == 60
    )
    attempts_after = read_echoed_requests(spark, tmp_path / "out")
    assert attempts_before and all(
        attempt in attempts_after for attempt in attempts_before
    )
    assert (
        len(attempts_after) == len({row.response_id for row, _ in attempts_after}) == 60
    )


def test_land_handles_duplicate_null_and_empty_input_and_preserves_cache_state(
    spark, sample, tmp_path
):
    sample.run("partners", None)
    unanswered = sample.run("partners", tenant_id=None)
    sample.requests += [
        *sample.requests,
        unanswered | {"run_id": None},
        unanswered | {"run_id": 3, "report": None},
    ]
    folder = sample.save(tmp_path)
    calls_df = plan_api_calls(
        read_table(spark, folder, "report_requests"),
        read_table(spark, folder, "report_catalog"),
    )
    replay_scanner = scanner(ReplayTransport(read_table(spark, folder, "responses")))
    responses_df = replay_scanner.land(calls_df, Store(spark)).select(
        "run_id", "status", "body", "ending"
    )
    assert_rows(
        responses_df,
        [
            (1, 200, None, "reply"),
            (2, None, None, "silence"),
            (None, None, None, "silence"),
        ],
    )
    assert calls_df.storageLevel == StorageLevel.NONE
    with cached(calls_df.where("run_id < 0")) as empty_df:
        assert (
            replay_scanner.land(empty_df, Store(spark)).isEmpty()
            and empty_df.storageLevel.useMemory
        )


def test_long_run_is_replayed_with_one_row_per_page(spark, sample, tmp_path):
    sample.run("customers", *[page(["x" * 5000], True)] * 200)
    folder = sample.save(tmp_path)
    calls_df = plan_api_calls(
        read_table(spark, folder, "report_requests"),
        read_table(spark, folder, "report_catalog"),
    )
    replay_df = ReplayTransport(read_table(spark, folder, "responses")).attach(calls_df)
    row_count, max_row_length = replay_df.agg(
        count("*"), F.max(length(to_json(struct("*"))))
    ).first()
    assert row_count == 201 and max_row_length < 6000


def test_replay_prefilter_keeps_requested_runs_with_few_false_positives(spark):
    responses_df = spark.range(-5000, 5000).toDF("run_id")
    run_ids = {
        row.run_id
        for row in _prefilter_responses(
            responses_df, responses_df.where("run_id % 100 = 0")
        ).collect()
    }
    assert run_ids >= set(range(-5000, 5000, 100)) and len(run_ids) < 110


def test_arrow_to_python_conversion_preserves_values():
    columns = [
        pa.array([2**63 - 1, None, -1, 0]),
        pa.array(["ñ", None, "", "b"]),
        pa.array([True, None, False, True]),
        pa.array([1, None, -1, 2**55], pa.timestamp("us")),
        pa.array(
            [[("a", "1")], None, [], [("b", None), ("c", "3")]],
            pa.map_(pa.string(), pa.string()),
        ),
        pa.array(
            [
                {"n": 1, "list": [1]},
                None,
                {"n": None, "list": None},
                {"n": 2, "list": []},
            ]
        ),
    ]
    for column in columns:
        for column_slice in (column, column[2:], column[1:2], column[:0]):
            assert list(fetch._values_of(column_slice)) == column_slice.to_pylist()


def test_responses_are_persisted_once_and_later_scans_append_with_new_ids(
    spark, sample, tmp_path
):
    sample.run("partners")
    folder = sample.save(tmp_path)
    first_df = scans.scan_report(
        spark, folder, tmp_path / "out", scanner(make_echo_transport())
    )
    assert (
        first_df.collect() == first_df.collect()
    )  # A refetch would return a different nonce
    assert (
        scans.scan_report(
            spark, folder, tmp_path / "out", scanner(make_echo_transport())
        ).collect()
        != first_df.collect()
    )
    assert (
        len(
            {
                row.response_id
                for row, _ in read_echoed_requests(spark, tmp_path / "out")
            }
        )
        == 2
    )


def test_report_jobs_consume_fetched_responses(spark, sample, tmp_path):
    sample.run("customers")
    folder = sample.save(tmp_path, without=["responses"])
    scans.fetch_live_reports(
        spark, folder, f"{folder}/responses", scanner(make_echo_transport(pages=3))
    )
    assert collect_sorted_rows(
        refresh_all_reports(spark, folder, tmp_path / "out", ["customers"]), "success"
    ) == [(True,)]
    assert collect_sorted_rows(
        Store(spark, tmp_path / "out").read("summary"), "filesGenerated"
    ) == [(3,)]


def test_schedule_refreshes_stale_reports_and_fetches_each_request_once(
    spark, sample, tmp_path
):
    sample.run("cash_inflow", subsidiary="3")
    folder = sample.save(tmp_path, without=["responses", "report_requests"])
    write_table(
        tmp_path / "report_requests.parquet/first.parquet",
        "report_requests",
        sample.requests,
    )

    def fetch_pending():
        return collect_sorted_rows(
            scans.fetch_pending_reports(
                spark, folder, f"{folder}/responses", scanner(make_echo_transport())
            ),
            "run_id",
        )

    assert fetch_pending() == [(1,)]
    for now, expected in [
        ("2026-02-24T02:00:00+01:00", []),
        ("2026-02-24T01:00:01", [(2,)]),
    ]:
        request_stale_reports(spark, folder, now=now).write.parquet(
            f"{folder}/report_requests.parquet", "append"
        )
        assert fetch_pending() == expected
    assert [
        echo["url"].endswith("subsidiary=3")
        for _, echo in read_echoed_requests(spark, f"{folder}/responses")
    ] == [True, True]


def test_request_concurrency_is_limited_globally_and_per_tenant(
    spark, sample, tmp_path
):
    for i in range(90):
        sample.run("partners", tenant_id=i % 3)
    throttled_scanner = scanner(
        make_echo_transport(), max_in_flight=4, max_per_tenant=2
    )
    scans.scan_report(spark, sample.save(tmp_path), tmp_path / "out", throttled_scanner)
    tenant_tasks = {
        (row.tenant_id, echo["task"])
        for row, echo in read_echoed_requests(spark, tmp_path / "out")
    }
    assert 1 < len({task for _, task in tenant_tasks}) <= 4
    assert all(
        sum(tenant == target_tenant for tenant, _ in tenant_tasks) <= 2
        for target_tenant in range(3)
    )


@pytest.mark.parametrize(
    ("statuses", "outcomes"),
    [
        ([429, 503, 200, 200], ["more", "last"]),
        ([200, 500, 500, 500], ["more", "http"]),
        ([401], ["http"]),
    ],
)
def test_transient_errors_are_retried_and_every_attempt_is_persisted(
    spark, sample, tmp_path, statuses, outcomes
):
    sample.run("customers")
    retrying_scanner = scanner(
        make_echo_transport(pages=2, statuses=statuses),
        retries=2,
        first_wait_seconds=0.01,
    )
    pages_df = scans.scan_paged(
        spark, sample.save(tmp_path), tmp_path / "out", retrying_scanner
    )
    assert collect_sorted_rows(pages_df, "page_no", "outcome") == list(
        enumerate(outcomes, 1)
    )
    attempts = sorted(
        read_echoed_requests(spark, tmp_path / "out"),
        key=lambda attempt: attempt[0].response_id,
    )
    assert [row.status for row, _ in attempts] == statuses
    assert len({echo["headers"]["Authorization"] for _, echo in attempts}) == len(
        statuses
    )


def test_executors_fetch_without_importing_the_library(spark, sample, tmp_path):
    sample.run("partners")
    scans.scan_report(
        spark, sample.save(tmp_path), tmp_path / "out", scanner(make_echo_transport())
    )
    assert [
        echo["has_library"] for _, echo in read_echoed_requests(spark, tmp_path / "out")
    ] == [False]


def test_failed_request_does_not_affect_other_requests(spark, sample, tmp_path):
    sample.run("partners")
    sample.run("sales_orders")
    result_df = scans.scan_report(
        spark,
        sample.save(tmp_path),
        scanner=scanner(make_echo_transport(fail_on="s_partners")),
    )
    assert collect_sorted_rows(result_df, "run_id", "status", "transport_failed") == [
        (1, None, True),
        (2, 200, False),
    ]


def test_credentials_do_not_leak_into_responses_table_or_repr(spark, sample, tmp_path):
    sample.run("partners", {})
    folder = sample.save(tmp_path)
    replay_scanner = scanner(ReplayTransport(read_table(spark, folder, "responses")))
    scans.scan_report(spark, folder, tmp_path / "out", replay_scanner)
    output = f"{Store(spark, tmp_path / 'out').read('responses').collect()} {replay_scanner} {replay_scanner.credentials(1)}"
    assert not re.search("ckey|tkey|secret|oauth_", output)


def test_credentials_are_read_from_environment_and_isolated_per_tenant(monkeypatch):
    for name in CREDENTIAL_ENV_VARS:
        monkeypatch.setenv(name, f"shared {name}")
    assert oauth.credentials_from_environment(7) == Credentials(
        *(f"shared {name}" for name in CREDENTIAL_ENV_VARS)
    )
    for name in CREDENTIAL_ENV_VARS:
        monkeypatch.setenv(f"TENANT_7_{name}", "own")
    assert oauth.credentials_from_environment(7) == Credentials(*["own"] * 5)
    with pytest.raises(oauth.MissingCredentialsError, match="TENANT_8_ACCOUNT_ID"):
        oauth.credentials_from_environment(8)


def test_resuming_failed_runs_fetches_only_missing_or_invalid_pages(
    spark, sample, tmp_path
):
    sample.run("customers", page([1], True), "<html>", page([3]))
    sample.run("customers", page([1], True))
    sample.run("customers", page([1]))
    folder = sample.save(tmp_path)
    refetch_plan(spark, folder, tmp_path / "plan")
    runs_df = scans.resume_broken_runs(
        spark,
        folder,
        tmp_path / "plan",
        tmp_path / "out",
        scanner(make_echo_transport(pages=4)),
    )
    assert collect_sorted_rows(runs_df, "run_id", "success", "pages_read") == [
        (1, True, 3),
        (2, True, 4),
    ]
    assert [
        (row.run_id, row.page_no)
        for row, _ in read_echoed_requests(spark, tmp_path / "out")
    ] == [(1, 2), (2, 2), (2, 3), (2, 4)]


def test_feed_folder_matches_brute_force_and_quarantines_malformed_files(
    spark, odd, tmp_path
):
    runs = ingestion.delivered_feeds(odd)
    files = {(run.tenant_id, run.run_id): run.last.body.encode() for run in runs}
    # Add two synthetic malformed files: one empty and one with invalid UTF-8.
    files |= {(99, 1_000_001): b"", (99, 1_000_002): b'"\xff"'}
    for (tenant_id, run_id), content in files.items():
        path = tmp_path / "feed files" / f"tenant_{tenant_id}/run_{run_id}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    expected = [
        *ingestion.load_feed_files(odd),
        *((n, 99, False, None, None, None) for n in (1_000_001, 1_000_002)),
    ]
    assert_rows(
        scans.load_feed_files(
            spark, odd.folder, str(tmp_path / "feed files"), tmp_path / "out"
        ),
        expected,
    )
    store = Store(spark, tmp_path / "out")
    assert_rows(
        store.read("quarantine").select("run_id"),
        [row[:1] for row in expected if not row[2]],
    )
    expected_lines = [
        (run.run_id, record.pos, *record.values)
        for run in runs
        for record in run.records
    ]
    assert_rows(store.read("lines").drop("path", "tenant_id"), expected_lines)


def test_empty_feed_files_follow_spark_file_discovery_rules(spark, tmp_path):
    visibility_by_prefix = {
        "": True,
        "tenant_1/": True,
        "a b/deeper/": True,
        "_staging/": False,
        "tenant_1/.": False,
    }
    for prefix in visibility_by_prefix:
        for name, content in {
            "empty.json": "",
            "full.json": "[]",
            "empty.txt": "",
        }.items():
            (tmp_path / f"{prefix}{name}").parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / f"{prefix}{name}").write_text(content)
    visible = [
        f"file:{tmp_path}/{prefix}"
        for prefix, is_visible in visibility_by_prefix.items()
        if is_visible
    ]
    expected = [
        (prefix + name, body)
        for prefix in visible
        for name, body in (("empty.json", ""), ("full.json", "[]"))
    ]
    assert_rows(read_feed_folder(spark, str(tmp_path)).select("path", "body"), expected)


def test_tenant_and_run_ids_are_parsed_from_bucketed_feed_paths(spark, tmp_path):
    subdirs = [
        "tenant_7",
        "tenant_7/bucket_0",
        "tenant_7/bucket_1/bucket_5",
        "bucket_3/tenant_7/bucket_2",
    ]
    for run_id, subdir in enumerate(subdirs):
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / f"run_{run_id}.json").write_text("[]")
    files_df = read_feed_folder(spark, str(tmp_path)).select("tenant_id", "run_id")
    assert_rows(files_df, [(7, run_id) for run_id in range(len(subdirs))])


@pytest.mark.parametrize(
    "system", [LocalFileSystem(), SubTreeFileSystem("/", LocalFileSystem())]
)
def test_list_children_is_non_recursive_and_limits_batch_size(
    system, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed_files, "_NAMES_PER_BATCH", 4)
    names = [f"/run_{run_id}.json" for run_id in range(9)]
    (tmp_path / "bucket_0").mkdir()
    for name in [*names, "/bucket_0/run_9.json"]:
        (tmp_path / name[1:]).touch()
    root = system.get_file_info(
        str(tmp_path) if isinstance(system, LocalFileSystem) else str(tmp_path)[1:]
    ).path
    batches = list(feed_files._list([pa.record_batch({"name": [""]})], system, root))
    assert list(map(len, batches)) == [4, 4, 2]
    entries = {
        row["name"]: row["is_file"] for batch in batches for row in batch.to_pylist()
    }
    assert entries == dict.fromkeys(names, True) | {"/bucket_0": False}
