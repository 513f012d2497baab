"""In-memory reference model of the input tables, with each run evaluated page by page."""

from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force.values import (
    INVALID,
    MISSING,
    Number,
    group_by,
    member,
    nonempty_string,
    parse_json,
    round_amount,
    is_truthy,
    typed,
)

PAGED = ("customers", "region_sales_accumulated", "region_item_sales_accumulated")
ENVELOPED_OR_BARE = (
    "entered_orders",
    "sales_funnel",
    "region_sales",
    "region_item_sales",
)
METRICS = {
    "accountsReceivable": "Cuentas por Cobrar",
    "salesOrders": "Órdenes de Venta",
    "totalInflow": "Total",
}
PAGE_CAP = 200


def get_scope(row):
    return (
        (row.subsidiary or "2")
        if row.report in ("cash_inflow", "purchase_orders")
        else ""
    )


class Attempt(SimpleNamespace):
    """A row of ``responses``."""

    @cached_property
    def document(self):
        return parse_json(self.body)

    def __getitem__(self, key):
        return member(self.document, key)

    @property
    def payload(self):
        data = self["data"]
        if self.report == "general_ledger":
            return self.document
        if self.report == "cash_inflow":
            return member(data if is_truthy(data) else self.document, "periods")
        if self.report == "purchase_orders":
            return [None if data is MISSING else data]
        if self.report in ENVELOPED_OR_BARE and (data is None or data is MISSING):
            return self.document
        return data

    @property
    def records(self):
        if isinstance(self.payload, dict):
            return [self.payload]
        return self.payload if isinstance(self.payload, list) else []

    @property
    def delivery_fault(self):
        if self.transport_error is not None or self.status is None:
            return "transport"
        if not 200 <= self.status <= 299:
            return "http"
        return "invalid_json" if self.document is INVALID else None

    @cached_property
    def fault(self):
        if self.delivery_fault:
            return self.delivery_fault
        if self.document is None and self.report != "general_ledger":
            return "bad_shape"
        if self["success"] is False and self.report in (*PAGED, "partners"):
            return "upstream"
        if self.report in ("partners", "cash_inflow") and is_truthy(self.payload):
            if not isinstance(self.payload, list) or None in self.payload:
                return "bad_shape"
            if self.report == "cash_inflow" and not all(map(_is_period, self.payload)):
                return "bad_shape"
        return None


def _is_period(period):
    if (
        not isinstance(period, dict)
        or not period
        or next(iter(period.values())) is None
    ):
        return False
    metrics = [member(next(iter(period.values())), name) for name in METRICS]
    return all(
        isinstance(metric, Number) or not is_truthy(metric) for metric in metrics
    )


class Run:
    def __init__(self, request, attempts, fields):
        self.run_id = request.run_id
        self.tenant_id = request.tenant_id
        self.report = request.report
        self.requested_at = request.requested_at
        self.requested_scope = get_scope(request)
        self.attempts, self.fields = attempts, fields
        self.order = (self.requested_at, self.run_id)
        self.counted = {
            a.page_no: a
            for a in sorted(attempts, key=lambda a: (a.fetched_at, a.response_id))
        }
        self.scope = get_scope(self.counted.get(1, request))
        self.stop_page, self.code = self._walk()
        self.last = self.counted.get(self.stop_page)
        self.good = self.code is None
        self.pages = (
            [self.counted[page_no] for page_no in range(1, self.stop_page + 1)]
            if self.good
            else []
        )
        self.is_snapshot = self.good and self.last["success"] is not False

    def _walk(self):
        for page_no in range(1, PAGE_CAP + 1):
            page = self.counted.get(page_no)
            if page is None:
                return page_no, "missing_page"
            if (
                page.fault
                or self.report not in PAGED
                or not is_truthy(page["hasNextChunk"])
            ):
                return page_no, page.fault
        return PAGE_CAP, "page_cap"

    @property
    def detail(self):
        if self.code == "transport":
            return self.last.transport_error
        if self.code == "http" and self.report != "general_ledger":
            return self.last.body or None
        return nonempty_string(self.last["error"]) if self.code == "upstream" else None

    @cached_property
    def records(self):
        records = []
        for page in self.pages:
            for pos, raw in enumerate(page.records):
                values = {
                    f.field_name: typed(member(raw, f.field_label), f.field_type)
                    for f in self.fields
                }
                record_id = next(
                    (values[f.field_name] for f in self.fields if f.is_record_id), None
                )
                metadata = {"page_no": page.page_no, "pos": pos, "record_id": record_id}
                records.append(
                    SimpleNamespace(
                        **metadata, raw=raw, values=tuple(values.values()), **values
                    )
                )
        return records

    @cached_property
    def keyed(self):
        return {record.record_id: record for record in self.records if record.record_id}

    @cached_property
    def periods(self):
        """The week and the three unrounded amounts of each period."""
        first_entries = [next(iter(record.raw.items())) for record in self.records]
        return [
            (
                week,
                [
                    (
                        float(member(metrics, name))
                        if is_truthy(member(metrics, name))
                        else 0.0
                    )
                    for name in METRICS
                ],
            )
            for week, metrics in first_entries
        ]

    @cached_property
    def weeks(self):
        return {
            week: [round_amount(amount) for amount in amounts]
            for week, amounts in self.periods
        }


class Tables:
    def __init__(self, folder):
        def read_rows(name, row_type=SimpleNamespace):
            return [
                row_type(**row)
                for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            ]

        self.folder = str(folder)
        self.deliveries = read_rows("responses", Attempt)
        self.attempts = list({row.response_id: row for row in self.deliveries}.values())
        self.catalog = {row.report: row for row in read_rows("report_catalog")}
        self.fields = group_by(
            sorted(read_rows("report_fields"), key=lambda f: f.field_no),
            lambda f: f.report,
        )
        self.lines = read_rows("order_lines")
        attempts_by_run = group_by(self.attempts, lambda attempt: attempt.run_id)
        runs = [
            Run(r, attempts_by_run.get(r.run_id, []), self.fields.get(r.report, []))
            for r in read_rows("report_requests")
        ]
        self._runs = sorted(runs, key=lambda run: run.order)

    def requested(self, *reports):
        return [run for run in self._runs if run.report in reports or not reports]

    def answered(self, *reports):
        return [run for run in self.requested(*reports) if run.attempts]

    def good(self, *reports):
        return [run for run in self.requested(*reports) if run.good]

    def snapshots(self, *reports):
        return [run for run in self.requested(*reports) if run.is_snapshot]

    def series(self, *reports):
        """Return snapshots grouped by tenant, report and scope, in request order."""
        return list(
            group_by(
                self.snapshots(*reports),
                lambda run: (run.tenant_id, run.report, run.scope),
            ).values()
        )

    def current(self, *reports):
        return [series[-1] for series in self.series(*reports)]
