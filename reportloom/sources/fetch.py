"""Executor-side scan logic: sign and send requests, then return the responses to Spark."""

import datetime
import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa

from reportloom.operators.keys import REQUEST_COLUMNS
from reportloom.sources.oauth import (
    Credentials,
    MissingCredentialsError,
    authorization_header,
)
from reportloom.sources.transport import Reply, Request, Send

CredentialSource = Callable[[int], Credentials]
Call = Mapping[str, Any]

# ``ending`` is "reply", "timeout", "unsent" (missing credentials) or "silence" (the transport returned nothing).
FETCH_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "tenant_id": pa.int64(),
        "report": pa.string(),
        "subsidiary": pa.string(),
        "requested_at": pa.timestamp("us"),
        "page_no": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
        "transport_error": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "elapsed_ms": pa.int32(),
        "endpoint": pa.string(),
        "parameters": pa.map_(pa.string(), pa.string()),
        "ending": pa.string(),
    }
)

_BATCH_CHARACTERS = 8_000_000
_BATCH_ROWS = 10_000
# Potentially transient failures: no response, timeouts, rate limiting and server errors.
_RETRYABLE_STATUSES = (None, 408, 429, 500, 502, 503, 504)


def fetch_batches(
    batches: Iterator[pa.RecordBatch],
    connect: Callable[[], Send],
    credentials: CredentialSource,
    waits: Sequence[float],
) -> Iterator[pa.RecordBatch]:
    """Execute a partition's API calls sequentially, buffering only a few megabytes of responses.

    ``waits`` holds the backoff delay in seconds before each retry of a page. Every attempt produces one row.
    In the input, each call is followed by the rows that the transport attached to it.
    """
    attempt_request = partial(_attempt_request, connect(), cache(credentials))
    rows = (
        row
        for batch in batches
        for row in _columns_to_rows(batch.schema.names, batch.columns)
    )
    buffer, buffered_chars = [], 0
    for _, call_rows in groupby(rows, itemgetter("run_id", "page_no")):
        for row in _fetch_pages(
            next(call_rows) | {"attached": call_rows}, attempt_request, waits
        ):
            buffer.append(row)
            buffered_chars += len(row["body"] or "")
            if buffered_chars > _BATCH_CHARACTERS or len(buffer) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, FETCH_SCHEMA)
                buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, FETCH_SCHEMA)


def _columns_to_rows(
    names: Sequence[str], columns: Sequence[pa.Array]
) -> Iterator[dict[str, Any]]:
    return (dict(zip(names, values)) for values in zip(*map(_values_of, columns)))


def _values_of(column: pa.Array) -> Iterable[Any]:
    """Return the same values as ``to_pylist`` without the overhead of wrapping each one in an Arrow scalar."""
    dtype = column.type
    if column.null_count:
        non_null_values = iter(_values_of(column.drop_null()))
        return (
            next(non_null_values) if is_valid else None
            for is_valid in _values_of(column.is_valid())
        )
    if pa.types.is_struct(dtype) and dtype.num_fields:
        return _columns_to_rows([field.name for field in dtype], column.flatten())
    if pa.types.is_map(dtype) and len(column):
        entries = list(zip(_values_of(column.keys), _values_of(column.items)))
        return (
            entries[start:end] for start, end in pairwise(_values_of(column.offsets))
        )
    if pa.types.is_integer(dtype) or dtype in (
        pa.string(),
        pa.bool_(),
        pa.timestamp("us"),
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _fetch_pages(
    call: Call,
    attempt_request: Callable[[Call, Mapping[str, str]], tuple[Reply, str]],
    waits: Sequence[float],
) -> Iterator[dict[str, Any]]:
    request_fields = {name: call[name] for name in (*REQUEST_COLUMNS, "endpoint")}
    for page_no in range(call["page_no"], call["last_page"] + 1):
        parameters = dict(call["parameters"]) | (
            {"chunk": str(page_no)} if call["is_paged"] else {}
        )
        for retry_delay in (*waits, None):
            response, outcome = attempt_request(call, parameters)
            now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
            attempt_fields = {
                "page_no": page_no,
                "parameters": parameters,
                "fetched_at": now,
                "ending": outcome,
            }
            yield request_fields | attempt_fields | response._asdict()
            if (
                retry_delay is None
                or outcome == "unsent"
                or response.status not in _RETRYABLE_STATUSES
            ):
                break
            time.sleep(retry_delay)
        if page_no == call["last_page"] or not _may_have_next_page(response):
            return


def _attempt_request(
    send: Send, credentials: CredentialSource, call: Call, parameters: Mapping[str, str]
) -> tuple[Reply, str]:
    headers = {"Accept": "application/json"}
    if call["needs_auth"]:
        try:
            headers["Authorization"] = authorization_header(
                call["endpoint"], parameters, credentials(call["tenant_id"])
            )
        except MissingCredentialsError as error:
            return Reply(transport_error=str(error)), "unsent"
    timeout_ms = call["timeout_ms"]
    response = send(
        Request(call["endpoint"], parameters, headers, timeout_ms, call["attached"])
    )
    if response is None:
        return Reply(transport_error="nothing came back"), "silence"
    if timeout_ms is not None and (response.elapsed_ms or 0) > timeout_ms:
        return Reply.too_late(timeout_ms, response.elapsed_ms), "timeout"
    return response, "reply"


def _may_have_next_page(response: Reply) -> bool:
    """Return whether to request the next page. Spark validates the landed pages later and drops any extras.

    A missing page cannot be recovered downstream, so pagination must never stop where Spark would expect another
    page. Integers are therefore parsed as floats, which have no digit limit, and pagination continues if a page
    is nested too deeply for Python to parse.
    """
    if response.transport_error is not None or response.status not in range(200, 300):
        return False
    try:
        page = json.loads(response.body or "", parse_int=float)
    except json.JSONDecodeError:
        return False
    except RecursionError:
        return True
    is_valid = isinstance(page, dict) and page.get("success") is not False
    return is_valid and page.get("hasNextChunk") not in (None, False, "")
