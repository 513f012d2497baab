"""Expected rows for the report, scan, landing, export and inspection jobs."""

import hashlib
import json
import math
from collections import Counter
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import ANY

from pytest import approx

from tests.brute_force.model import (
    PAGE_CAP,
    ENVELOPED_OR_BARE,
    METRICS,
    PAGED,
    get_scope,
)
from tests.brute_force.values import (
    INVALID,
    MISSING,
    JsonText,
    Number,
    group_by,
    kind,
    member,
    nonempty_string,
    round_amount,
    size,
    total,
    is_truthy,
    to_integer,
)


def partner(record):
    department = (
        record.departamento if is_truthy(member(record.raw, "Departamento")) else ""
    )
    return record.id, record.internalId, record.name, record.hasLoginAccess, department


def report_cash_inflow(tables, scope="2"):
    for run in tables.good("cash_inflow"):
        if run.scope == scope:
            for index, label in enumerate(METRICS.values()):
                for week_pos, (week, amounts) in enumerate(run.weeks.items(), 1):
                    yield run.run_id, index + 1, label, week_pos, week, amounts[index]
                if not run.weeks:
                    yield run.run_id, index + 1, label, 0, None, None


def report_partners(tables):
    return [
        (run.run_id, r.pos, *partner(r), len(run.records))
        for run in tables.good("partners")
        for r in run.records
    ]


def _paged_rows(report):
    return lambda t: [
        (run.run_id, r.page_no, r.pos, *r.values)
        for run in t.good(report)
        for r in run.records
    ]


def _typed_rows(report):
    return lambda t: [
        (run.run_id, r.pos, *r.values) for run in t.good(report) for r in run.records
    ]


report_customers = _paged_rows("customers")
report_region_sales_accumulated = _paged_rows("region_sales_accumulated")
report_region_item_sales_accumulated = _paged_rows("region_item_sales_accumulated")
report_sales_orders = _typed_rows("sales_orders")
report_sales_funnel = _typed_rows("sales_funnel")
report_region_sales = _typed_rows("region_sales")
report_region_item_sales = _typed_rows("region_item_sales")
report_general_ledger = _typed_rows("general_ledger")


def report_purchase_orders(tables, scope="2"):
    for run in tables.good("purchase_orders"):
        if run.scope == scope:
            (record,) = run.records
            yield run.run_id, kind(record.raw), *record.values, JsonText(
                run.last.payload
            )


def report_entered_orders(tables):
    for run in tables.good("entered_orders"):
        payload = run.last.payload
        periods = member(payload, "periods")
        count = len(periods) if isinstance(periods, list) else None
        yield run.run_id, kind(run.last["data"]) not in ("null", "missing"), kind(
            payload
        ), count, JsonText(payload)


def refresh_all_reports(tables):
    for run in tables.requested():
        failed_page = None if run.good else run.stop_page
        yield run.run_id, run.report, run.requested_scope, run.good, run.code, failed_page, len(
            run.records
        )


def stored_state(tables):
    return [
        (r.run_id, r.report, r.good, r.code, len(r.pages), len(r.records))
        for r in tables.answered(*PAGED)
    ]


def _body_size_and_hash(page):
    if page is None or page.body is None:
        return None, None
    return size(page.body), hashlib.sha256(page.body.encode()).hexdigest()


def scan_report(tables):
    for run in tables.requested():
        entry = tables.catalog[run.report]
        page = run.counted.get(1)
        if entry.needs_auth and run.report not in PAGED:
            params = (
                entry.script_id,
                entry.deploy_id,
                run.requested_scope if entry.takes_subsidiary else None,
            )
            yield run.run_id, *params, page and page.status, *_body_size_and_hash(
                page
            ), not page or page.fault == "transport"


def scan_paged(tables):
    for run in tables.requested(*PAGED):
        for page_no in range(1, run.stop_page + 1):
            page = run.counted.get(page_no)
            outcome = "more" if page_no < run.stop_page else run.code or "last"
            yield run.run_id, page_no, outcome, page and page.status, *_body_size_and_hash(
                page
            )


def scan_json_feed(tables):
    for run in tables.requested("general_ledger"):
        if run.last and (run.last.elapsed_ms or 0) > 30000:
            yield run.run_id, "timeout", None, None, None
        elif run.code:
            yield run.run_id, run.code, None, None, None
        else:
            yield run.run_id, "ok", kind(run.last.document), *_body_size_and_hash(
                run.last
            )


def fetch_live_reports(tables, get_endpoint_override=lambda run: None):
    for run in tables.requested():
        entry = tables.catalog[run.report]
        endpoint = get_endpoint_override(run) or (entry.endpoint, entry.script_id)
        for page_no in range(1, run.stop_page + 1):
            page = run.counted.get(page_no)
            if (
                page
                and run.report == "general_ledger"
                and (page.elapsed_ms or 0) > 30000
            ):
                page = None
            request = *endpoint, run.requested_scope if entry.takes_subsidiary else None
            response = (
                page and page.status,
                _body_size_and_hash(page)[1],
                not page or page.fault == "transport",
            )
            yield run.run_id, page_no, run.tenant_id, run.report, *request, *response


def archive_old_runs(tables):
    current_ids = {run.run_id for run in tables.current()}
    archived = [
        a
        for a in tables.attempts
        if a.requested_at < datetime(2026, 3, 1) and a.run_id not in current_ids
    ]
    body_counts = Counter((a.tenant_id, a.body) for a in archived if a.body is not None)
    ref_counts = {
        a.response_id: body_counts.get((a.tenant_id, a.body)) for a in archived
    }
    for a in tables.attempts:
        tier = "archive" if a.response_id in ref_counts else "live"
        yield a.response_id, a.run_id, a.tenant_id, tier, _body_size_and_hash(a)[
            1
        ], ref_counts.get(a.response_id)


def _flatten_json(value, path):
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    segments = [
        (str(key).replace("~", "~0").replace("/", "~1"), child)
        for key, child in children
    ]
    return [
        leaf
        for token, child in segments
        for leaf in _flatten_json(child, f"{path}/{token}")
    ] or [(path, value)]


def flatten_payloads(tables):
    for run in tables.good(
        "sales_orders", "purchase_orders", "general_ledger", *ENVELOPED_OR_BARE
    ):
        for path, leaf in (
            _flatten_json(run.last.payload, "")
            if run.last.payload is not MISSING
            else ()
        ):
            text, flag = (
                leaf if isinstance(leaf, scalar_type) else None
                for scalar_type in (str, bool)
            )
            number = (
                approx(float(leaf), rel=0, abs=0) if isinstance(leaf, Number) else None
            )
            yield run.run_id, path, run.report, kind(leaf), text, number, flag


def delivered_feeds(tables):
    runs = tables.answered("general_ledger")
    return [
        r
        for r in runs
        if r.last.status == 200
        and r.last.transport_error is None
        and r.last.body is not None
    ]


def load_feed_files(tables):
    for run in delivered_feeds(tables):
        totals = (
            len(run.records),
            total(r.debit for r in run.records),
            total(r.credit for r in run.records),
        )
        yield run.run_id, run.tenant_id, run.good, *(totals if run.good else [None] * 3)


def land_responses(tables):
    deliveries = group_by(tables.deliveries, lambda row: (row.report, get_scope(row)))
    for key, runs in group_by(
        tables.answered(), lambda run: (run.report, run.scope)
    ).items():
        pages = [page for run in runs for page in run.counted.values()]
        total_bytes = sum(size(page.body or "") for page in pages)
        last_fetched_at = max(page.fetched_at for page in pages)
        yield *key, len(runs), len(pages), total_bytes, last_fetched_at, len(
            deliveries[key]
        ) - len(pages)


def write_json(tables):
    for run in tables.good(
        *ENVELOPED_OR_BARE, "sales_orders", "purchase_orders", "general_ledger"
    ):
        payload = None if run.last.payload is MISSING else run.last.payload
        member_count = len(payload) if isinstance(payload, (list, dict)) else None
        yield run.run_id, run.report, kind(payload), member_count, JsonText(payload)


def write_bundles(tables):
    for run in tables.good(*PAGED):
        bundle = {
            "success": True,
            "totalRecords": run.last["totalRecords"],
            "totalChunks": run.last["totalChunks"],
            "filesGenerated": Number(str(len(run.pages))),
            "files": [
                {key: page[key] for key in ("chunk", "count", "data")}
                for page in run.pages
            ],
        }
        sizes = ",".join(str(len(page.records)) for page in run.pages)
        yield run.run_id, run.report, len(run.pages), sizes, JsonText(bundle)


def write_replies(tables):
    bundles = {row[0]: row[-1] for row in write_bundles(tables)}
    for run in tables.requested():
        if not run.good:
            yield run.run_id, run.report, 500, _ErrorJsonMatcher(run)
        else:
            yield run.run_id, run.report, 200, bundles.get(run.run_id) or JsonText(
                _expected_reply(run)
            )


def _expected_reply(run):
    if run.report == "cash_inflow":
        return [
            {"categoriaCuenta": label}
            | {
                week: Number(repr(amounts[index]))
                for week, amounts in run.weeks.items()
            }
            for index, label in enumerate(METRICS.values())
        ]
    if run.report != "partners":
        return None if run.last.payload is MISSING else run.last.payload
    entries = [
        {
            "id": member(raw, "ID"),
            "internalId": member(raw, "ID interno"),
            "name": member(raw, "Nombre"),
            "hasLoginAccess": member(raw, "Acceso de inicio de sesión") == "true",
            "departamento": (
                member(raw, "Departamento")
                if is_truthy(member(raw, "Departamento"))
                else ""
            ),
        }
        for raw in run.last.records
    ]
    return {"success": True, "count": Number(str(len(entries))), "data": entries}


class _ErrorJsonMatcher:
    """Matcher for a JSON error body with the fields the run's client expects and the upstream message, if any."""

    def __init__(self, run):
        self.run = run

    def __eq__(self, text):
        actual, run = json.loads(text), self.run
        error = actual.pop("error")
        has_success_field = run.report in (
            "partners",
            "sales_orders",
            "purchase_orders",
            "general_ledger",
        )
        if (run.code, run.report) == ("upstream", "partners") and is_truthy(
            run.last["error"]
        ):
            error_matches = JsonText(run.last["error"]) == json.dumps(error)
        elif run.code == "http" and run.detail:
            error_matches = error == run.detail
        elif (
            run.code == "upstream"
            and run.report in PAGED
            and kind(run.last["error"]) not in ("missing", "null")
        ):
            message = error.removeprefix(
                f"Page {run.stop_page}: upstream reported a failure"
            ).removeprefix(": ")
            error_matches = message in (run.last["error"], JsonText(run.last["error"]))
        else:
            error_matches = error.startswith(f"Page {run.stop_page}: ")
        return error_matches and actual == (
            {"success": False} if has_success_field else {}
        )


def answers(tables):
    for run, (run_id, report, status, response) in zip(
        tables.requested(), write_replies(tables)
    ):
        if (
            report == "general_ledger"
            and run.last
            and (run.last.elapsed_ms or 0) > 30000
        ):
            timed_out_run = SimpleNamespace(
                report=report, code="transport", stop_page=1
            )
            yield run_id, report, "timeout", 500, 1, 0, _ErrorJsonMatcher(timed_out_run)
        else:
            yield run_id, report, run.code, status, run.stop_page, len(
                run.records
            ), response


def write_chunk_files(tables):
    for run in tables.current(*PAGED):
        for page_no, records in group_by(
            run.records, lambda record: record.page_no
        ).items():
            boundary_ids = records[0].record_id or "", records[-1].record_id or ""
            yield run.run_id, page_no, run.tenant_id, run.report, len(
                records
            ), *boundary_ids, ANY


def _nulls_last(*values):
    return [(1,) if value is None else (0, value) for value in values]


def tenant_blocks(tables, chunk_size):
    for tenant, lines in group_by(tables.lines, lambda line: line.tenant_id).items():
        lines = sorted(lines, key=lambda line: _nulls_last(line.doc_date, line.line_id))
        yield tenant, [
            lines[start : start + chunk_size]
            for start in range(0, len(lines), chunk_size)
        ]


def export_table_in_blocks(tables, chunk_size=3900):
    for tenant, blocks in tenant_blocks(tables, chunk_size):
        for block_no, block in enumerate(blocks, 1):
            boundary_ids = (block[0].line_id, block[-1].line_id)
            memo_bytes = sum(size(line.memo or "") for line in block)
            yield tenant, block_no, len(block), *boundary_ids, memo_bytes, sum(
                map(len, blocks)
            ), len(blocks), block_no < len(blocks)


def decode_responses(tables):
    for attempt in tables.attempts:
        document, data = attempt.document, attempt["data"]
        if document is INVALID:
            yield attempt.response_id, False, None, None, None, None
        elif document is None:
            yield attempt.response_id, True, "null", None, None, None
        else:
            coalesced_data = document if data is None or data is MISSING else data
            truthy_data = data if is_truthy(data) else document
            yield attempt.response_id, True, kind(document), kind(data), kind(
                coalesced_data
            ), kind(truthy_data)


class Containing:
    """Matcher that compares equal to any non-empty string containing ``part``."""

    def __init__(self, part):
        self.part = part or ""

    def __eq__(self, text):
        return bool(text) and self.part in text


def collect_errors(tables):
    failed_runs = [run for run in tables.answered() if not run.good]
    return [
        (r.run_id, r.report, r.stop_page, False, r.code, r.detail, Containing(r.detail))
        for r in failed_runs
    ]


def check_success(tables):
    for run in tables.good():
        if not run.is_snapshot:
            yield run.run_id, run.tenant_id, run.report, nonempty_string(
                run.last["error"]
            ), len(run.records)


def count_records(tables):
    for run in tables.good("partners"):
        reported_count = to_integer(run.last["count"], 64)
        yield run.run_id, True, len(run.records), reported_count, reported_count == len(
            run.records
        )


def _payload_row(run, payload):
    return (
        run.run_id,
        run.report,
        kind(payload),
        None if payload is MISSING else JsonText(payload),
    )


def unwrap_or_self(tables):
    return [
        _payload_row(run, run.last.payload) for run in tables.good(*ENVELOPED_OR_BARE)
    ]


def unwrap_truthy(tables):
    for run in tables.good("cash_inflow"):
        yield _payload_row(
            run, run.last["data"] if is_truthy(run.last["data"]) else run.last.document
        )


def unwrap_data(tables):
    return [_payload_row(run, run.last.payload) for run in tables.good("sales_orders")]


def wrap_single_row(tables):
    return [
        _payload_row(run, run.last.payload) for run in tables.good("purchase_orders")
    ]


def explode_records(tables):
    return [
        (run.run_id, r.pos, kind(r.raw), JsonText(r.raw))
        for run in tables.good("partners")
        for r in run.records
    ]


def union_pages(tables):
    return [
        (run.run_id, r.page_no, r.pos, run.report, r.record_id)
        for run in tables.good(*PAGED)
        for r in run.records
    ]


def chunk_manifest(tables):
    for run in tables.good(*PAGED):
        for page in run.pages:
            yield run.run_id, page.page_no, run.report, to_integer(
                page["chunk"], 32
            ), to_integer(page["count"], 64)


def run_summary(tables):
    for run in tables.good(*PAGED):
        totals = to_integer(run.last["totalRecords"], 64), to_integer(
            run.last["totalChunks"], 32
        )
        yield run.run_id, run.report, True, *totals, len(run.pages)


def trim_pages(tables):
    for run in tables.answered(*PAGED):
        for attempt in run.attempts:
            if attempt is not run.counted[attempt.page_no]:
                disposition = "superseded"
            elif attempt.page_no <= run.stop_page:
                disposition = "read"
            else:
                disposition = "surplus" if run.good else "stranded"
            yield attempt.response_id, run.run_id, attempt.page_no, disposition, run.stop_page


def enforce_page_cap(tables):
    return [
        (run.run_id, run.report, run.stop_page, run.code == "page_cap")
        for run in tables.answered(*PAGED)
    ]


def page_cap_headroom(tables):
    finished_runs = [
        run for run in tables.answered(*PAGED) if run.code in (None, "page_cap")
    ]
    for key, runs in group_by(
        finished_runs, lambda run: (run.tenant_id, run.report)
    ).items():
        page_counts = [run.stop_page for run in runs if run.good]
        latest = runs[-1]
        status = "over" if latest.code else "near" if latest.stop_page >= 180 else "ok"
        yield *key, len(page_counts), len(runs) - len(page_counts), max(
            page_counts, default=None
        ), PAGE_CAP - latest.stop_page, status


def paging_audit(tables):
    for run in tables.good(*PAGED):
        records_by_id = group_by(
            [record for record in run.records if record.record_id],
            lambda record: record.record_id,
        )
        violation_counts = (
            sum(to_integer(page["count"]) != len(page.records) for page in run.pages),
            sum(to_integer(page["chunk"]) != page.page_no for page in run.pages),
            sum(
                to_integer(page["totalRecords"]) != len(run.records)
                for page in run.pages
            ),
            sum(
                len({record.page_no for record in records}) > 1
                for records in records_by_id.values()
            ),
        )
        yield run.run_id, run.report, len(run.records), *violation_counts, not any(
            violation_counts
        )


def refetch_plan(tables):
    for run in tables.answered(*PAGED):
        if run.code in (None, "page_cap"):
            continue
        valid_pages = {
            page_no: page
            for page_no, page in run.counted.items()
            if page_no <= PAGE_CAP and not page.fault
        }
        terminal_pages = [
            page_no
            for page_no, page in valid_pages.items()
            if not is_truthy(page["hasNextChunk"])
        ]
        reported_totals = [
            to_integer(page["totalChunks"]) or 0 for page in valid_pages.values()
        ]
        last_page_candidates = [
            *run.counted,
            *(page_no + 1 for page_no in valid_pages),
            *reported_totals,
        ]
        last_page = (
            min(terminal_pages)
            if terminal_pages
            else min(max(last_page_candidates), PAGE_CAP)
        )
        for page_no in set(range(1, last_page + 1)) - set(valid_pages):
            reason = (
                run.counted[page_no].fault if page_no in run.counted else "missing_page"
            )
            yield run.run_id, page_no, reason, sum(
                attempt.page_no == page_no for attempt in run.attempts
            ), last_page


def _fill_missing_amount(amount):
    return 0.0 if amount is None or math.isnan(amount) else amount


def clean_columns(tables, subsidiary="2"):
    for line in tables.lines:
        if line.subsidiary == subsidiary:
            texts = line.doc_no, line.sales_region or "", line.memo or ""
            yield line.line_id, *texts, line.billed == "true", line.quantity or 0, round_amount(
                _fill_missing_amount(line.amount)
            )


def assign_chunks(tables, chunk_size=3900):
    sorted_lines = sorted(
        tables.lines,
        key=lambda line: _nulls_last(line.doc_date, line.doc_no, line.line_id),
    )
    return [
        (line.line_id, i + 1, i // chunk_size + 1, i % chunk_size)
        for i, line in enumerate(sorted_lines)
    ]


def filter_subsidiary(tables):
    return [
        tuple(vars(line).values()) for line in tables.lines if line.subsidiary == "2"
    ]


def project_rename(tables):
    return [
        (r.line_id, r.doc_no, r.sales_region, r.memo, r.billed, r.quantity, r.amount)
        for r in tables.lines
    ]


def flags_from_text(tables):
    return [(line.line_id, line.billed == "true") for line in tables.lines]


def fill_blank_text(tables):
    return [
        (line.line_id, line.sales_region or "", line.item or "", line.memo or "")
        for line in tables.lines
    ]


def fill_zero_amounts(tables):
    return [
        (line.line_id, line.quantity or 0, _fill_missing_amount(line.amount))
        for line in tables.lines
    ]


def round_amounts(tables):
    return [
        (line.line_id, None if line.amount is None else round_amount(line.amount))
        for line in tables.lines
    ]
