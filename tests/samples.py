"""Builders for test input tables. All names, addresses, amounts and malformed responses are synthetic."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime.datetime(2026, 2, 23)

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_INT = pa.int32()
_FLAG = pa.bool_()
_REQUEST_COLUMNS = {
    "run_id": _ID,
    "tenant_id": _ID,
    "report": _TEXT,
    "subsidiary": _TEXT,
    "requested_at": _TIME,
}
COLUMNS = {
    "report_requests": _REQUEST_COLUMNS,
    "responses": {
        "response_id": _ID,
        **_REQUEST_COLUMNS,
        **{"page_no": _INT, "status": _INT, "body": _TEXT, "transport_error": _TEXT},
        **{"fetched_at": _TIME, "elapsed_ms": _INT},
    },
    "report_catalog": {
        **dict.fromkeys(
            ("report", "handling", "endpoint", "script_id", "deploy_id"), _TEXT
        ),
        **dict.fromkeys(("needs_auth", "takes_subsidiary"), _FLAG),
        **dict.fromkeys(("chunk_size", "max_chunks", "timeout_ms"), _INT),
    },
    "account_endpoints": {
        "tenant_id": _ID,
        **dict.fromkeys(("report", "endpoint", "script_id", "deploy_id"), _TEXT),
    },
    "report_fields": {
        **{"report": _TEXT, "field_no": _INT},
        **dict.fromkeys(("field_label", "field_name", "field_type"), _TEXT),
        **dict.fromkeys(("is_required", "is_record_id"), _FLAG),
    },
    "order_lines": {
        **{
            "line_id": _ID,
            "tenant_id": _ID,
            "subsidiary": _TEXT,
            "doc_no": _TEXT,
            "doc_date": pa.date32(),
        },
        **{
            "sales_region": _TEXT,
            "item": _TEXT,
            "quantity": _INT,
            "amount": pa.float64(),
        },
        **{"billed": _TEXT, "memo": _TEXT},
    },
}

HANDLING_BY_REPORT = {
    "cash_inflow": "matrix",
    "partners": "directory",
    **dict.fromkeys(
        ("customers", "region_sales_accumulated", "region_item_sales_accumulated"),
        "paged",
    ),
    "sales_orders": "data_only",
    "purchase_orders": "single_row",
    **dict.fromkeys(
        ("entered_orders", "sales_funnel", "region_sales", "region_item_sales"),
        "data_or_self",
    ),
    "general_ledger": "unchanged",
}

# Format: label:name[:type]. The first two fields are required, and the first is the record ID if the report has one.
_DOCUMENT_LAYOUT = "Documento:doc_no|Fecha:doc_date:date|Cliente:customer_id|Región:sales_region|Importe:amount:decimal"
_LINE_LAYOUT = (
    "ID de línea:line_ref|Documento:doc_no|Fecha:doc_date:date|Región:sales_region|Artículo:item"
    "|Cantidad:quantity:decimal|Importe:amount:decimal"
)
_LAYOUTS = {
    "partners": "ID interno:internalId|ID:id|Nombre:name|Acceso de inicio de sesión:hasLoginAccess:flag"
    "|Departamento:departamento",
    "customers": "ID interno:customer_id|Nombre:name|Región:sales_region|Correo:email|Cliente principal:parent_id"
    "|Límite de crédito:credit_limit:decimal",
    "region_sales": _DOCUMENT_LAYOUT,
    "region_sales_accumulated": _DOCUMENT_LAYOUT,
    "region_item_sales": _LINE_LAYOUT,
    "region_item_sales_accumulated": _LINE_LAYOUT,
    "sales_orders": "Núm. de orden:order_no|Cliente:customer_id|Estado:order_status|Entrega:due_date:date"
    "|Pendiente:open_amount:decimal",
    "purchase_orders": "Moneda:currency|Órdenes:order_count:decimal|Importe:amount:decimal",
    "sales_funnel": "Oportunidad:opportunity_id|Fecha:opened_on:date|Etapa:stage|Origen:channel"
    "|Contactos:contacts:decimal|Importe:amount:decimal",
    "general_ledger": "Línea:line_ref|Asiento:entry_no|Fecha:posted_on:date|Cuenta:account|Debe:debit:decimal"
    "|Haber:credit:decimal|Nota:memo",
}
FIELDS = {
    report: [f"{field}:string".split(":")[:3] for field in spec.split("|")]
    for report, spec in _LAYOUTS.items()
}


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(COLUMNS[table_name])),
        path,
        row_group_size=200,
    )


def page(records, has_next=False, **members):
    """Build the response body for one page."""
    return {"success": True, "hasNextChunk": has_next, "data": records, **members}


class Sample:
    """Collects requests, responses and order lines, and saves them with a report catalog and field definitions."""

    def __init__(self):
        self.requests = []
        self.responses = []
        self.lines = []

    def run(self, report, *bodies, tenant_id=1, subsidiary=None, at=None, run_id=None):
        """Add a request with one HTTP 200 response per page. Default timestamps increase with each request."""
        request_no = len(self.requests) + 1
        request = {
            "run_id": request_no if run_id is None else run_id,
            "tenant_id": tenant_id,
            "report": report,
            "subsidiary": subsidiary,
            "requested_at": at or START + datetime.timedelta(hours=request_no),
        }
        self.requests.append(request)
        for page_no, body in enumerate(bodies, 1):
            self.reply(request, body, page_no=page_no)
        return request

    def reply(self, request, body, after=None, **overrides):
        """Add a response, by default the request's latest. ``body`` is text, None, or a value to serialize as JSON."""
        response_no = len(self.responses) + 1
        response = {
            "response_id": response_no,
            **request,
            "page_no": 1,
            "status": 200,
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
            "transport_error": None,
            "fetched_at": request["requested_at"]
            + datetime.timedelta(seconds=response_no if after is None else after),
            "elapsed_ms": 100,
            **overrides,
        }
        self.responses.append(response)
        return response

    def save(self, data_dir, without=(), page_cap=200):
        tables = {
            "report_requests": self.requests,
            "responses": self.responses,
            "order_lines": self.lines,
            "report_catalog": [
                _catalog_row(report, handling, page_cap)
                for report, handling in HANDLING_BY_REPORT.items()
            ],
            "report_fields": [
                dict(
                    zip(
                        COLUMNS["report_fields"],
                        (
                            report,
                            n,
                            *field,
                            n <= 2,
                            n == 1 and report != "purchase_orders",
                        ),
                    )
                )
                for report, fields in FIELDS.items()
                for n, field in reversed(list(enumerate(fields, 1)))
            ],
        }
        for table_name in tables.keys() - without:
            write_table(
                f"{data_dir}/{table_name}.parquet", table_name, tables[table_name]
            )
        return str(data_dir)


def _catalog_row(report, handling, page_cap):
    row = {
        "report": report,
        "handling": handling,
        "takes_subsidiary": handling in ("matrix", "single_row"),
    }
    if handling == "unchanged":
        return row | {
            "endpoint": "https://feed.invalid/ledger",
            "needs_auth": False,
            "timeout_ms": 30000,
        }
    row |= {
        "endpoint": "https://erp.invalid/run",
        "needs_auth": True,
        "script_id": f"s_{report}",
        "deploy_id": "d1",
    }
    return row | (
        {"chunk_size": 3900, "max_chunks": page_cap} if handling == "paged" else {}
    )
