"""Transports that send upstream requests over HTTP or replay previously landed responses."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, wait
from contextlib import suppress
from http.cookiejar import DefaultCookiePolicy
from typing import Any, NamedTuple, Protocol
from urllib.parse import quote, urlencode

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from reportloom.operators.keys import ATTEMPT_ORDER
from reportloom.operators.ordering import last_per_group

_READ_BYTES = 1 << 16
# Size, in 64-bit words, of the bitmap used to prefilter responses by run ID.
_BITMAP_WORDS = 1 << 19


class Request(NamedTuple):
    """A signed GET request. ``attached`` iterates over the rows that the transport attached to the call."""

    url: str
    parameters: Mapping[str, str]
    headers: Mapping[str, str]
    timeout_ms: int | None
    attached: Iterator[Mapping[str, Any]]

    def __repr__(self) -> str:
        return f"Request({self.url!r}, {dict(self.parameters)!r})"


class Reply(NamedTuple):
    status: int | None = None
    body: str | None = None
    transport_error: str | None = None
    elapsed_ms: int | None = None

    @classmethod
    def too_late(cls, timeout_ms: int, elapsed_ms: int) -> "Reply":
        return cls(
            transport_error=f"no whole reply within {timeout_ms} ms",
            elapsed_ms=elapsed_ms,
        )


# Sends one request from an executor. Returns None if there was no response.
Send = Callable[[Request], Reply | None]


class Transport(Protocol):
    def attach(self, calls_df: DataFrame) -> DataFrame:
        """Return the planned calls plus any extra rows needed to send them.

        Each extra row has its call's ``tenant_id``, ``run_id`` and ``page_no``, and ``place`` > 0 (the call is 0).
        """

    def connector(self) -> Callable[[], Send]:
        """Return a ``Send`` factory that is serialized to the executors and called once per task."""


class HttpTransport:
    """HTTP transport based on ``requests``, with one connection pool per task.

    A call's timeout covers the entire request, from connecting to the last byte, even if data is still arriving.
    ``stall_seconds`` is the socket inactivity timeout for calls that have no timeout of their own.
    ``new_session`` may supply a ``requests.Session`` with proxies, certificates or retries.
    Cookies are never stored or sent, because a task serves multiple tenants.
    """

    def __init__(
        self, stall_seconds: float = 600, new_session: Callable[[], Any] | None = None
    ) -> None:
        self._stall_seconds = stall_seconds
        self._new_session = new_session

    def attach(self, calls_df: DataFrame) -> DataFrame:
        return calls_df

    def connector(self) -> Callable[[], Send]:
        return self._connect

    def _connect(self) -> Send:
        session = self._open_session()

        def send(request: Request) -> Reply:
            nonlocal session
            start_time, timeout_ms = time.monotonic(), request.timeout_ms
            timeout_seconds = None if timeout_ms is None else timeout_ms / 1000
            reply = _RequestWorker(
                session, request, timeout_seconds or self._stall_seconds
            ).within(timeout_seconds)
            elapsed_ms = int((time.monotonic() - start_time) * 1000) + 1
            if reply is not None:
                return reply._replace(elapsed_ms=elapsed_ms)
            # The timed-out worker may still be using the old session.
            session = self._open_session()
            return Reply.too_late(timeout_ms, max(elapsed_ms, timeout_ms + 1))

        return send

    def _open_session(self) -> Any:
        import requests

        session = (self._new_session or requests.Session)()
        session.cookies = requests.cookies.RequestsCookieJar(
            DefaultCookiePolicy(allowed_domains=[])
        )
        return session


class _RequestWorker:
    """Sends a request and streams its response on a background thread that the caller can abandon on timeout.

    A socket timeout applies to each socket read, and fetching the headers or one body chunk may take any number of
    those. Checking the elapsed time between chunks would therefore not enforce an overall deadline.
    """

    def __init__(
        self, session: Any, request: Request, socket_timeout_seconds: float
    ) -> None:
        self._session = session
        self._request = request
        self._silence_seconds = socket_timeout_seconds
        self._answer, self._is_abandoned = None, False
        self._outcome: Future[Reply | None] = Future()

    def within(self, seconds: float | None) -> Reply | None:
        """Send the request and return its reply, or None if it does not complete within ``seconds``."""
        threading.Thread(target=self._run, name="exchange", daemon=True).start()
        if wait([self._outcome], seconds).done:
            return self._outcome.result()
        self._is_abandoned = True
        # Interrupt a blocking read. If that fails, the thread exits at its next chunk or socket timeout.
        with suppress(AttributeError, OSError, RuntimeError, ValueError):
            self._answer.raw.shutdown()
        return None

    def _run(self) -> None:
        import requests

        try:
            self._outcome.set_result(self._read())
        except requests.RequestException as error:
            self._outcome.set_result(
                Reply(transport_error=f"{type(error).__name__}: {error}")
            )
        except BaseException as error:
            self._outcome.set_exception(error)

    def _read(self) -> Reply | None:
        url, parameters, headers, *_ = self._request
        query = urlencode(parameters, quote_via=quote)
        body = bytearray()
        self._answer = self._session.get(
            url,
            params=query,
            headers=headers,
            timeout=self._silence_seconds,
            stream=True,
        )
        with self._answer as response:
            for chunk in response.iter_content(_READ_BYTES):
                if self._is_abandoned:
                    return None
                body += chunk
            return Reply(
                response.status_code, body.decode("utf-8-sig", errors="replace")
            )


class ReplayTransport:
    """Replays landed ``responses`` with no delay, to simulate a scan offline.

    Recorded responses are joined to the calls as one row each, so replay scales to any number of responses.
    """

    def __init__(self, responses: DataFrame) -> None:
        self._responses = responses

    def attach(self, calls_df: DataFrame) -> DataFrame:
        # Safe to collect: the number of distinct reports is bounded by the catalog size.
        reports = [row.report for row in calls_df.select("report").distinct().collect()]
        prefiltered_df = _prefilter_responses(
            self._responses.where(col("report").isin(reports)), calls_df
        )
        recorded_df = prefiltered_df.select(
            "run_id",
            col("page_no").alias("place"),
            struct(*Reply._fields).alias("reply"),
            *ATTEMPT_ORDER,
        )
        page_ranges_df = calls_df.select("run_id", "tenant_id", "page_no", "last_page")
        attempts_df = recorded_df.join(page_ranges_df.hint("merge"), "run_id").where(
            "place BETWEEN page_no AND last_page"
        )
        # The join already partitions by run_id, so selecting the latest attempts needs no extra shuffle.
        latest_df = last_per_group(
            attempts_df, [*page_ranges_df.columns, "place"], ATTEMPT_ORDER
        ).drop(*ATTEMPT_ORDER)
        return calls_df.unionByName(latest_df, allowMissingColumns=True)

    def connector(self) -> Callable[[], Send]:
        return _ReplayReader


def _prefilter_responses(responses: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Prefilter responses to the runs in ``calls_df``, so a small scan does not shuffle every recorded response.

    Only a bounded-size bitmap is broadcast. There are no false negatives, but false positives grow with the run count.
    """
    run_hash = xxhash64("run_id")
    word_index = pmod(shiftright(run_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), run_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = calls_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return responses.join(broadcast(bitmap_df), is_bit_set, "left_semi")


class _ReplayReader:
    """Reads each call's recorded pages on demand, keeping one page in memory at a time."""

    def __init__(self) -> None:
        self._pages = self._page = None

    def __call__(self, request: Request) -> Reply | None:
        page_no = int(request.parameters.get("chunk", 1))
        if request.attached is not self._pages:
            self._pages, self._page = request.attached, next(request.attached, None)
        while self._page and self._page["place"] < page_no:
            self._page = next(self._pages, None)
        return (
            Reply(**self._page["reply"])
            if self._page and self._page["place"] == page_no
            else None
        )
