"""Expected rows for the cash, sales, ledger, master-data, quality, health and streaming jobs."""

import bisect
import datetime
import math
import statistics
from collections import Counter
from decimal import Decimal
from functools import partial
from itertools import pairwise

from pytest import approx

from tests.brute_force.ingestion import partner
from tests.brute_force.model import PAGE_CAP, METRICS, PAGED
from tests.brute_force.values import (
    INVALID,
    MISSING,
    ZERO,
    JsonText,
    group_by,
    kind,
    member,
    parse_json,
    size,
    quantize_to_cents,
    total,
    is_truthy,
    typed,
)


class Between:
    """Matcher that compares equal to any value in an inclusive range."""

    def __init__(self, low, high):
        self.low, self.high = low, high

    def __eq__(self, value):
        return value is not None and self.low <= value <= self.high

    def __repr__(self):
        return f"Between({self.low}, {self.high})"


def _weekly_decimal_amounts(run):
    def to_decimal(amount):
        return (
            quantize_to_cents(Decimal(repr(amount))) if abs(amount) < 10**16 else ZERO
        )

    return {
        week: [to_decimal(amount) for amount in amounts]
        for week, amounts in run.weeks.items()
    }


def _rmse(errors):
    return approx(
        round(math.sqrt(statistics.fmean(error**2 for error in errors)), 2), rel=1e-9
    )


def explode_periods(tables):
    for run in tables.good("cash_inflow"):
        for pos, (week, amounts) in enumerate(run.periods):
            yield run.run_id, pos, week, *amounts


def unpivot_categories(tables):
    for run_id, pos, week, *amounts in explode_periods(tables):
        for index, label in enumerate(METRICS.values()):
            yield run_id, pos, index + 1, label, week, amounts[index]


def pivot_weeks(tables, weeks=("2026-03-02", "2026-03-09", "2026-03-16", "2026-03-23")):
    for run in tables.good("cash_inflow"):
        for index, label in enumerate(METRICS.values()):
            cells = [
                run.weeks[week][index] if week in run.weeks else None for week in weeks
            ]
            yield run.run_id, index + 1, run.scope, label, *cells


def weeks_in_first_seen_order(tables):
    return list(
        dict.fromkeys(week for run in tables.good("cash_inflow") for week in run.weeks)
    )


def pivot_discovered_weeks(tables):
    return pivot_weeks(tables, weeks_in_first_seen_order(tables))


def cash_inflow_consolidated(tables):
    cells = [
        (run.tenant_id, *cell)
        for run in tables.current("cash_inflow")
        for cell in _weekly_decimal_amounts(run).items()
    ]
    for key, group in group_by(cells, lambda cell: cell[:2]).items():
        yield *key, len(group), *map(sum, zip(*(amounts for *_, amounts in group)))


def cash_inflow_total_check(tables):
    for run in tables.snapshots("cash_inflow"):
        for week, (receivable, orders, inflow) in _weekly_decimal_amounts(run).items():
            if abs(inflow - receivable - orders) > Decimal("0.01"):
                yield run.run_id, week, receivable, orders, inflow, inflow - receivable - orders


def cash_inflow_revisions(tables):
    for series in tables.series("cash_inflow"):
        for week, cells in group_by(
            [cell for run in series for cell in _weekly_decimal_amounts(run).items()],
            lambda c: c[0],
        ).items():
            inflows = [amounts[2] for _, amounts in cells]
            deltas = [abs(after - before) for before, after in pairwise(inflows)]
            revision_stats = sum(delta != 0 for delta in deltas), max(
                deltas, default=ZERO
            )
            yield series[0].tenant_id, series[0].scope, week, len(inflows), inflows[
                0
            ], inflows[-1], *revision_stats


def net_cash_by_week(tables):
    inflow, outflow = {}, {}
    for run in tables.current("cash_inflow"):
        inflow |= {
            (run.tenant_id, run.scope, week): amounts[2]
            for week, amounts in _weekly_decimal_amounts(run).items()
        }
    for run in tables.current("purchase_orders"):
        entries = member(run.last["data"], "Semanas")
        for entry in entries if isinstance(entries, list) else []:
            if isinstance(member(entry, "Semana"), str):
                amount = typed(member(entry, "Importe"), "decimal")
                outflow.setdefault(
                    (run.tenant_id, run.scope, entry["Semana"]), []
                ).append(amount)
    for key in {*inflow, *outflow}:
        cash_in = inflow.get(key, ZERO)
        cash_out = total(outflow.get(key, []))
        yield *key, cash_in, cash_out, cash_in - cash_out


def cash_inflow_calibration(tables):
    pairs = []
    for series in tables.series("cash_inflow"):
        forecasts = [
            (
                week,
                math.ceil((typed(week, "date") - run.requested_at.date()).days / 7),
                amounts[2],
            )
            for run in series
            for week, amounts in run.weeks.items()
            if typed(week, "date")
        ]
        actuals = {week: amount for week, lead, amount in forecasts if lead == 0}
        pairs += [
            (lead, amount, actuals[week])
            for week, lead, amount in forecasts
            if lead > 0 and week in actuals
        ]
    for lead, group in group_by(pairs, lambda pair: pair[0]).items():
        sum_of_squares = math.fsum(x * x for _, x, _ in group)
        factor = (
            math.fsum(x * y for _, x, y in group) / sum_of_squares
            if sum_of_squares
            else 1.0
        )
        errors = _rmse(y - x for _, x, y in group), _rmse(
            y - factor * x for _, x, y in group
        )
        yield lead, len(group), approx(factor, rel=1e-9), *errors


def region_sales_by_month(tables):
    for run in tables.current("region_sales_accumulated"):
        dated_records = [record for record in run.keyed.values() if record.doc_date]
        months = group_by(
            dated_records,
            lambda record: (record.sales_region or "", record.doc_date.replace(day=1)),
        )
        sums = {
            key: total(record.amount for record in records)
            for key, records in months.items()
        }
        for region, month in months:
            ytd_total = sum(
                v
                for (r, m), v in sums.items()
                if r == region and m.year == month.year and m <= month
            )
            yield run.tenant_id, region, month, len(months[region, month]), sums[
                region, month
            ], ytd_total


def top_items_by_region(tables):
    for run in tables.current("region_item_sales_accumulated"):
        for region, lines in group_by(
            [r for r in run.keyed.values() if r.item], lambda r: r.sales_region or ""
        ).items():
            items = [
                (
                    item,
                    total(line.quantity for line in group),
                    total(line.amount for line in group),
                )
                for item, group in group_by(lines, lambda line: line.item).items()
            ]
            for rank, item in enumerate(
                sorted(items, key=lambda item: (-item[2], item[0]))[:5], 1
            ):
                yield run.tenant_id, region, rank, *item


def _aging_bucket(run, order):
    if order.due_date is None:
        return "undated"
    days_overdue = (run.requested_at.date() - order.due_date).days
    return ("not_due", "1_30", "31_60", "61_90", "over_90")[
        bisect.bisect_left([0, 30, 60, 90], days_overdue)
    ]


def order_backlog_aging(tables):
    for run in tables.current("sales_orders"):
        for bucket, orders in group_by(
            run.keyed.values(), partial(_aging_bucket, run)
        ).items():
            yield run.tenant_id, bucket, len(orders), total(
                order.open_amount for order in orders
            )


def sales_reconciliation(tables):
    line_runs = {
        run.tenant_id: run for run in tables.current("region_item_sales_accumulated")
    }
    for run in tables.current("region_sales_accumulated"):
        if run.tenant_id not in line_runs:
            continue
        lines = group_by(
            [r for r in line_runs[run.tenant_id].keyed.values() if r.doc_no],
            lambda r: r.doc_no,
        )
        for doc_no in {*run.keyed, *lines}:
            doc_total = (
                total([run.keyed[doc_no].amount]) if doc_no in run.keyed else None
            )
            lines_total = (
                total(line.amount for line in lines[doc_no])
                if doc_no in lines
                else None
            )
            status = "match" if doc_total == lines_total else "differs"
            status = (
                "no_lines"
                if lines_total is None
                else "no_document" if doc_total is None else status
            )
            yield run.tenant_id, doc_no, doc_total, len(
                lines.get(doc_no, [])
            ), lines_total, status


def orders_with_customer_as_of(tables):
    snapshots = group_by(tables.snapshots("customers"), lambda run: run.tenant_id)
    for run in tables.snapshots("sales_orders"):
        prior_snapshots = [
            s
            for s in snapshots.get(run.tenant_id, [])
            if s.requested_at <= run.requested_at
        ]
        for order in run.records:
            customer = (
                prior_snapshots[-1].keyed.get(order.customer_id)
                if prior_snapshots
                else None
            )
            details = (
                (customer.name, customer.sales_region, customer.credit_limit)
                if customer
                else (None, None, None)
            )
            snapshot_id = prior_snapshots[-1].run_id if prior_snapshots else None
            yield run.run_id, order.pos, order.order_no, order.customer_id, snapshot_id, bool(
                customer
            ), *details


def funnel_stage_moves(tables):
    transitions = [
        ((run.tenant_id, previous_run.keyed[key].stage, record.stage), record)
        for series in tables.series("sales_funnel")
        for previous_run, run in pairwise(series)
        for key, record in run.keyed.items()
        if key in previous_run.keyed
    ]
    for (tenant, from_stage, to_stage), group in group_by(
        transitions, lambda transition: transition[0]
    ).items():
        if from_stage is not None and to_stage is not None and from_stage != to_stage:
            distinct_count = len({record.record_id for _, record in group})
            yield tenant, from_stage, to_stage, len(group), distinct_count, total(
                record.amount for _, record in group
            )


def funnel_win_model(tables):
    latest = {
        (run.tenant_id, key): r
        for run in tables.snapshots("sales_funnel")
        for key, r in run.keyed.items()
    }
    for key, record in latest.items():
        won = {"Ganada": True, "Perdida": False}.get(record.stage)
        is_recent = record.opened_on and record.opened_on >= datetime.date(2026, 1, 1)
        yield *key, (
            "open" if won is None else "test" if is_recent else "train"
        ), won, Between(0, 1)


def weighted_funnel(tables):
    for run in tables.current("sales_funnel"):
        open_records = [
            record
            for record in run.keyed.values()
            if record.stage not in ("Ganada", "Perdida")
        ]
        for stage, records in group_by(
            open_records, lambda record: record.stage or ""
        ).items():
            amounts = [record.amount or ZERO for record in records]
            amount_range = Between(
                total(min(a, 0) for a in amounts), total(max(a, 0) for a in amounts)
            )
            yield run.tenant_id, stage, len(records), total(amounts), Between(
                0, len(records)
            ), amount_range


def _ledger_totals(lines):
    return (
        len(lines),
        total(line.debit for line in lines),
        total(line.credit for line in lines),
    )


def ledger_trial_balance(tables):
    for run in tables.current("general_ledger"):
        dated_lines = [line for line in run.keyed.values() if line.posted_on]
        for account, lines in group_by(
            dated_lines, lambda line: line.account or ""
        ).items():
            balance = ZERO
            for month, group in sorted(
                group_by(lines, lambda line: line.posted_on.replace(day=1)).items()
            ):
                count, debit, credit = _ledger_totals(group)
                balance += debit - credit
                yield run.tenant_id, account, month, count, debit, credit, balance


def ledger_unbalanced_entries(tables):
    for run in tables.snapshots("general_ledger"):
        for entry, lines in group_by(
            run.records, lambda line: line.entry_no or ""
        ).items():
            count, debit, credit = _ledger_totals(lines)
            if debit != credit:
                yield run.run_id, entry, run.tenant_id, count, debit, credit, debit - credit


def customers_upsert(tables):
    for series in tables.series("customers"):
        for key, versions in group_by(
            [(key, run) for run in series for key in run.keyed], lambda pair: pair[0]
        ).items():
            first, last = versions[0][1], versions[-1][1]
            yield last.tenant_id, *last.keyed[
                key
            ].values, first.run_id, last.run_id, last is series[-1]


def publish_sales_model(tables):
    documents, customers = (
        {
            (run.tenant_id, key): record
            for run in tables.current(report)
            for key, record in run.keyed.items()
        }
        for report in ("region_sales_accumulated", "customers")
    )
    for run in tables.current("region_item_sales_accumulated"):
        for line in run.keyed.values():
            document = documents.get((run.tenant_id, line.doc_no))
            customer = document and customers.get((run.tenant_id, document.customer_id))
            join_status = (
                "linked" if customer else "no_customer" if document else "no_document"
            )
            details = (
                document and document.customer_id,
                customer and customer.name,
                customer and customer.sales_region,
            )
            yield run.tenant_id, *line.values, *details, join_status


def item_sales_merge(tables):
    current = tables.current("region_item_sales_accumulated", "region_item_sales")
    for tenant, runs in group_by(
        sorted(current, key=lambda run: run.order), lambda run: run.tenant_id
    ).items():
        for key in {key for run in runs for key in run.keyed}:
            source_runs = [run for run in runs if key in run.keyed]
            yield tenant, *source_runs[-1].keyed[key].values, source_runs[
                -1
            ].run_id, len(source_runs) == 2


def snapshot_changes(tables):
    for series in tables.series("customers", "sales_orders", "general_ledger"):
        for previous_run, run in pairwise([None, *series]):
            before = previous_run.keyed if previous_run else {}
            for key in {*before, *run.keyed}:
                row_prefix = (
                    run.run_id,
                    key,
                    run.tenant_id,
                    run.report,
                    previous_run.run_id if previous_run else None,
                )
                if key not in before or key not in run.keyed:
                    yield *row_prefix, "delete" if key in before else "insert", ""
                elif before[key].values != run.keyed[key].values:
                    field_values = zip(
                        run.fields, before[key].values, run.keyed[key].values
                    )
                    yield *row_prefix, "update", ",".join(
                        f.field_name for f, old, new in field_values if old != new
                    )


def partner_history(tables):
    for series in tables.series("partners"):
        for key in {key for run in series for key in run.keyed}:
            states = [
                partner(run.keyed[key])[2:] if key in run.keyed else None
                for run in series
            ]
            change_indices = [
                i for i, state in enumerate(states) if i == 0 or state != states[i - 1]
            ]
            end_times = [*(series[i].requested_at for i in change_indices[1:]), None]
            versions = [
                (*states[i], series[i].requested_at, end)
                for i, end in zip(change_indices, end_times)
                if states[i]
            ]
            for version_no, version in enumerate(versions, 1):
                yield series[0].tenant_id, key, version_no, *version


def partner_access_by_department(tables):
    for run in tables.current("partners"):
        for department, records in group_by(
            run.keyed.values(), lambda record: partner(record)[4] or ""
        ).items():
            flags = [
                member(record.raw, "Acceso de inicio de sesión") for record in records
            ]
            invalid_count = sum(flag not in ("true", "false") for flag in flags)
            yield run.tenant_id, department, len(flags), flags.count(
                "true"
            ), invalid_count


def find_root(parents, node):
    """Traverse the ``parents`` mapping up from ``node`` and return the root, depth and traversal status."""
    for depth in range(len(parents)):
        if parents[node] not in parents:
            return node, depth, "dangling" if parents[node] else "rooted"
        node = parents[node]
    return None, None, "loop"


def customer_top_parent(tables):
    for run in tables.current("customers"):
        parents = {key: record.parent_id for key, record in run.keyed.items()}
        for key in parents:
            yield run.tenant_id, key, *find_root(parents, key)


def sales_by_customer_family(tables):
    families = {
        (tenant, key): (root, status)
        for tenant, key, root, _, status in customer_top_parent(tables)
    }
    family_documents = [
        (
            (
                run.tenant_id,
                *families.get((run.tenant_id, document.customer_id), (None, "unknown")),
            ),
            document,
        )
        for run in tables.current("region_sales_accumulated")
        for document in run.keyed.values()
    ]
    for family, pairs in group_by(family_documents, lambda pair: pair[0]).items():
        customers = {document.customer_id for _, document in pairs} - {None}
        yield *family, len(customers), len(pairs), total(
            document.amount for _, document in pairs
        )


def schema_drift(tables):
    drift_timestamps = {}
    for run in tables.snapshots(*tables.fields):
        objects = [record.raw for record in run.records if isinstance(record.raw, dict)]
        observed_labels = {label for raw in objects for label in raw}
        for label in (
            observed_labels ^ {field.field_label for field in run.fields}
            if objects
            else ()
        ):
            drift = "undeclared" if label in observed_labels else "absent"
            drift_timestamps.setdefault(
                (run.tenant_id, run.report, label, drift), []
            ).append(run.requested_at)
    return [
        (*key, len(times), min(times), max(times))
        for key, times in drift_timestamps.items()
    ]


def infer_record_schema(tables):
    for report in set(tables.catalog) - {"cash_inflow", "entered_orders"}:
        objects = [
            r.raw
            for run in tables.snapshots(report)
            for r in run.records
            if isinstance(r.raw, dict)
        ]
        for label in {label for raw in objects for label in raw}:
            type_counts = Counter(kind(member(raw, label)) for raw in objects)
            type_counts["nested"] = type_counts["array"] + type_counts["object"]
            types = ("string", "number", "boolean", "nested")
            counts = [type_counts[name] for name in (*types, "null", "missing")]
            yield report, label, *counts, max(types, key=type_counts.__getitem__)


def violations(run, record):
    if not isinstance(record.raw, dict):
        yield "", "not_object"
        return
    for field, value in zip(run.fields, record.values):
        if member(record.raw, field.field_label) in (MISSING, None, ""):
            if field.is_required:
                yield field.field_name, "required"
        elif value is None:
            yield field.field_name, "wrong_type"


def quarantine_records(tables):
    for run in tables.snapshots(*tables.fields):
        for record in run.records:
            for field_name, violation in violations(run, record):
                yield run.run_id, record.page_no, record.pos, field_name, run.report, violation


def field_distinct_estimates(tables):
    for report, fields in tables.fields.items():
        for name in (
            field.field_name for field in fields if field.field_type == "string"
        ):
            values = Counter(
                getattr(record, name)
                for run in tables.snapshots(report)
                for record in run.records
            )
            del values[None]
            yield report, name, values.total(), (
                approx(len(values), rel=0.05, abs=2) if values else 0
            )


def volume_anomalies(tables):
    for series in tables.series():
        counts = [len(run.records) for run in series]
        for index in range(1, len(series)):
            run, count, baseline = (
                series[index],
                counts[index],
                statistics.median(counts[max(0, index - 5) : index]),
            )
            status = (
                "shrunk"
                if count < baseline / 2
                else "grown" if count > baseline * 2 else "normal"
            )
            yield run.run_id, run.tenant_id, run.report, count, float(baseline), status


def report_freshness(tables):
    now = max((run.requested_at for run in tables.requested()), default=None)
    for key, runs in group_by(
        tables.requested(), lambda run: (run.tenant_id, run.report, run.requested_scope)
    ).items():
        if snapshots := [run for run in runs if run.is_snapshot]:
            latest = snapshots[-1]
            age_seconds = (now - latest.requested_at) // datetime.timedelta(seconds=1)
            yield *key, len(runs), len(snapshots), latest.run_id, len(
                runs
            ) - 1 - runs.index(latest), age_seconds
        else:
            yield *key, len(runs), 0, None, len(runs), None


def request_stale_reports(tables):
    runs = tables.requested()
    stale = sorted(
        row[:3]
        for row in report_freshness(tables)
        if row[-1] is None or row[-1] > 24 * 3600
    )
    for run_id, (tenant_id, report, scope) in enumerate(
        stale, max((run.run_id for run in runs), default=0) + 1
    ):
        yield run_id, tenant_id, report, scope or None, runs[-1].requested_at


def outage_spells(tables):
    erp_runs = [run for run in tables.answered() if run.report != "general_ledger"]
    for tenant, runs in group_by(erp_runs, lambda run: run.tenant_id).items():
        failures = []
        for run in [*runs, None]:
            if run and not run.good:
                failures.append(run)
                continue
            if len(failures) > 1:
                times = (
                    failures[0].requested_at,
                    failures[-1].requested_at,
                    run and run.requested_at,
                )
                yield failures[0].run_id, tenant, failures[0].code, len(failures), len(
                    {r.report for r in failures}
                ), *times
            failures = []


def peak_concurrency(tables):
    timed_attempts = [
        a
        for a in tables.attempts
        if (a.elapsed_ms or 0) > 0 and a.report != "general_ledger"
    ]
    for tenant, attempts in group_by(
        timed_attempts, lambda attempt: attempt.tenant_id
    ).items():
        millisecond = datetime.timedelta(milliseconds=1)
        calls = [
            (a.fetched_at - a.elapsed_ms * millisecond, a.fetched_at, a.status)
            for a in attempts
        ]
        for day, daily_calls in group_by(calls, lambda call: call[0].date()).items():
            peak = max(
                sum(start <= call[0] < end for start, end, _ in calls)
                for call in daily_calls
            )
            yield tenant, day, len(daily_calls), sum(
                status == 429 for *_, status in daily_calls
            ), peak


def retry_outcomes(tables):
    def get_error_code(attempt):
        is_capped = attempt.page_no >= PAGE_CAP and is_truthy(attempt["hasNextChunk"])
        return attempt.fault or ("page_cap" if is_capped else "none")

    sorted_attempts = sorted(
        tables.attempts, key=lambda attempt: (attempt.fetched_at, attempt.response_id)
    )
    pages = group_by(
        sorted_attempts, lambda attempt: (attempt.run_id, attempt.page_no)
    ).values()
    for key, group in group_by(
        pages, lambda attempts: (attempts[0].report, get_error_code(attempts[0]))
    ).items():
        retried = [attempts for attempts in group if len(attempts) > 1]
        yield *key, len(group), len(retried), sum(
            get_error_code(attempts[-1]) == "none" for attempts in retried
        )


def latency_percentiles(tables):
    timed_attempts = [
        attempt for attempt in tables.attempts if attempt.elapsed_ms is not None
    ]
    for report, attempts in group_by(
        timed_attempts, lambda attempt: attempt.report
    ).items():
        latencies = sorted(attempt.elapsed_ms for attempt in attempts)
        count, tolerance = len(latencies), 0.001 * len(latencies) + 1
        ranks = [
            (math.ceil(q * count - tolerance), math.floor(q * count + tolerance))
            for q in (0.5, 0.95, 0.99)
        ]
        yield report, count, *(
            Between(latencies[max(lo, 1) - 1], latencies[min(hi, count) - 1])
            for lo, hi in ranks
        )


def fetch_time_model(tables):
    ok_attempts = [
        a for a in tables.attempts if a.status == 200 and a.transport_error is None
    ]
    samples = [
        attempt
        for attempt in ok_attempts
        if None not in (attempt.body, attempt.elapsed_ms)
    ]
    for report, attempts in group_by(samples, lambda attempt: attempt.report).items():
        sizes, latencies = [size(a.body) / 1000 for a in attempts], [
            a.elapsed_ms for a in attempts
        ]
        constant_fit = 0, statistics.fmean(latencies)
        slope, intercept = (
            statistics.linear_regression(sizes, latencies)
            if len(set(sizes)) > 1
            else constant_fit
        )
        rmse = _rmse(ms - intercept - slope * kb for kb, ms in zip(sizes, latencies))
        yield report, len(attempts), approx(intercept, rel=1e-9), approx(
            slope, rel=1e-9
        ), rmse


def run_states(tables):
    for run in tables.answered(*PAGED):
        state = {None: "complete", "missing_page": "waiting"}.get(run.code, "failed")
        yield run.run_id, run.report, state, run.code, run.stop_page, len(run.records)


def partner_directory(tables):
    return [
        (run.tenant_id, r.pos, run.run_id, *partner(r))
        for run in tables.current("partners")
        for r in run.records
    ]


def cash_inflow_cells(tables):
    cells = {
        (run.tenant_id, run.scope, week): (run.run_id, *amounts)
        for run in tables.snapshots("cash_inflow")
        for week, amounts in run.weeks.items()
    }
    return [(*key, *values) for key, values in cells.items()]


def hourly_health(tables):
    hours = group_by(
        tables.attempts,
        lambda a: (a.report, a.fetched_at.replace(minute=0, second=0, microsecond=0)),
    )
    for key, attempts in hours.items():
        errors = Counter(attempt.delivery_fault for attempt in attempts)
        total_bytes = sum(size(attempt.body or "") for attempt in attempts)
        max_latency = max(
            (a.elapsed_ms for a in attempts if a.elapsed_ms is not None), default=None
        )
        yield *key, len(attempts), errors["transport"], errors["http"], errors[
            "invalid_json"
        ], total_bytes, max_latency


def alerts(tables):
    for run in tables.requested():
        first_response_at = min(
            (attempt.fetched_at for attempt in run.attempts), default=None
        )
        if (
            first_response_at is None
            or first_response_at - run.requested_at > datetime.timedelta(seconds=600)
        ):
            yield run.run_id, run.tenant_id, run.report, (
                "slow" if first_response_at else "unanswered"
            ), first_response_at


def erase_customer_details(tables, listed=None):
    if listed is None:
        listed = {row[:2] for row in customers_upsert(tables) if not row[-1]}
    for attempt in (
        attempt for attempt in tables.attempts if attempt.report == "customers"
    ):
        document = parse_json(attempt.body)
        data = member(document, "data")
        entries = [
            entry
            for entry in (data if isinstance(data, list) else [data])
            if (attempt.tenant_id, typed(member(entry, "ID interno"), "string"))
            in listed
        ]
        for entry in entries:
            entry.update(Nombre=MISSING, Correo=MISSING)
        if entries:
            action, body = "rewritten", JsonText(document)
        elif (
            attempt.body
            and document is INVALID
            and any(tenant == attempt.tenant_id for tenant, _ in listed)
        ):
            action, body = "blanked", ""
        else:
            action, body = "kept", attempt.body
        yield attempt.response_id, attempt.run_id, attempt.tenant_id, action, len(
            entries
        ), body
