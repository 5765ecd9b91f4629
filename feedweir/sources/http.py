"""Fetch HTTP endpoints from the executors: one GET each, without retries or pagination."""

from __future__ import annotations

import gzip
import time
import urllib.error
import urllib.request
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from socket import gaierror
from threading import Thread
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from feedweir.frames import with_columns
from feedweir.session import get_shuffle_partitions
from feedweir.sources.content_encoding import decompress
from feedweir.sources.tables import Tables

# The request timeout, and the error code recorded when it is exceeded.
TIMEOUT_SECONDS = 30
TIMEOUT_CODE = "ECONNABORTED"
UNDECODABLE_CODE = "ERR_BAD_ENCODING"

REQUESTS_PER_TASK = 16
CREDENTIAL_HEADERS = ("authorization", "proxy-authorization", "cookie", "x-api-key")

# Buffered responses are flushed to Spark once their URLs and bodies total this many characters.
_CHUNK_CHARACTERS = 16_000_000

_ERROR_CODES = {
    TimeoutError: TIMEOUT_CODE,
    gaierror: "ENOTFOUND",
    ConnectionRefusedError: "ECONNREFUSED",
    ConnectionResetError: "ECONNRESET",
}

_RESPONSE_DDL = """batch_id BIGINT, url STRING, headers_sent INT, http_status INT, status_text STRING,
                 body STRING, error_code STRING, received_at BIGINT"""
_RESPONSE_ARROW = pa.schema(
    {
        "batch_id": pa.int64(),
        "url": pa.string(),
        "headers_sent": pa.int32(),
        "http_status": pa.int32(),
        "status_text": pa.string(),
        "body": pa.string(),
        "error_code": pa.string(),
        "received_at": pa.int64(),
    }
)


class Request(NamedTuple):
    """An HTTP GET request. ``endpoint`` is the full source row."""

    url: str
    headers: Mapping[str, str]
    timeout: float
    endpoint: Mapping[str, Any]


class Response(NamedTuple):
    """An HTTP response, or the ``error_code`` of a failed request.

    A transport may return ``body`` as raw bytes, along with their ``content_encoding``.
    """

    http_status: int | None = None
    status_text: str | None = None
    body: str | bytes | None = None
    error_code: str | None = None
    content_encoding: str | None = None

    def decoded(self, charset: str = "utf-8") -> Response:
        """Return the response with its body decoded to text, or with an error code if corrupt."""
        if not isinstance(self.body, bytes):
            return self
        try:
            text = decompress(self.body, self.content_encoding).decode(
                charset, "replace"
            )
        except ValueError:
            return Response(
                self.http_status, self.status_text, error_code=UNDECODABLE_CODE
            )
        return self._replace(body=text, content_encoding=None)


class TransportError(Exception):
    """Raised when a request gets no response. The argument is the error code to record."""


Transport = Callable[[Request], Response]


def fetch_payloads(
    endpoints: DataFrame,
    transport: Transport | None = None,
    timeout: float = TIMEOUT_SECONDS,
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """Request each row's ``url`` with its ``headers`` and return the responses.

    Headers are optional, and either a map or an array of name/value structs. A failure becomes a
    row with an ``error_code`` and never stops the other requests. Every evaluation of the result
    sends the requests, so write it to a table before reading it.
    """
    repartitioned = endpoints.filter("url IS NOT NULL").repartition(
        get_shuffle_partitions(endpoints.sparkSession), "batch_id"
    )
    fetch = partial(_fetch_one, transport or http_get, timeout)
    responses = repartitioned.mapInArrow(
        partial(_fetch_partition, fetch, requests_per_task), _RESPONSE_DDL
    )
    return with_columns(responses, received_at="timestamp_millis(received_at)")


def http_get(request: Request) -> Response:
    """Send a GET request with a single timeout covering DNS lookup, redirects, headers and body.

    This is the standard transport. Socket timeouts only apply per operation, so the request runs on
    a daemon thread that is abandoned on timeout. It exits at its next chunk or socket timeout.
    """
    if not request.url.lower().startswith(("http://", "https://")):
        raise TransportError("ERR_INVALID_URL")
    future: Future[Response] = Future()

    def run_request() -> None:
        try:
            future.set_result(_send_request(request))
        except Exception as error:
            future.set_exception(error)

    Thread(target=run_request, daemon=True).start()
    return future.result(request.timeout).decoded("utf-8-sig")


def with_recorded_responses(endpoints: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each endpoint to the recorded response for its batch, for use by :func:`replay`."""
    recorded = responses.dropDuplicates(["batch_id"]).selectExpr(
        "batch_id", "struct(http_status, status_text, body, error_code) AS recorded"
    )
    return endpoints.join(recorded, "batch_id", "left")


def replay(request: Request) -> Response:
    """Return the recorded response. Use this transport to run without network access."""
    if request.endpoint["recorded"] is None:
        raise TransportError("ENORESPONSE")
    return Response(**request.endpoint["recorded"])


def replay_compressed(request: Request) -> Response:
    """Like :func:`replay`, but cycle through gzip, deflate and no compression by batch ID."""
    recorded = replay(request)
    if recorded.body is None:
        return recorded
    codecs = [("gzip", gzip.compress), ("deflate", zlib.compress), (None, bytes)]
    encoding, compress = codecs[request.endpoint["batch_id"] % len(codecs)]
    return recorded._replace(
        body=compress(recorded.body.encode()), content_encoding=encoding
    )


def fetch_logged_requests(
    fetches: DataFrame, transport: Transport, tables: Tables
) -> DataFrame:
    """Run :func:`fetch_payloads` on call log rows. Replay transports read from ``tables``."""
    endpoints = fetches.select("batch_id", "url", "headers")
    if transport in (replay, replay_compressed):
        endpoints = with_recorded_responses(endpoints, tables.responses)
    return fetch_payloads(endpoints, transport)


def _send_request(request: Request) -> Response:
    deadline = time.monotonic() + request.timeout
    http_request = urllib.request.Request(request.url)
    for name, value in request.headers.items():
        # Credentials must not be forwarded to another host on a redirect.
        is_secret = name.lower() in CREDENTIAL_HEADERS
        (
            http_request.add_unredirected_header
            if is_secret
            else http_request.add_header
        )(name, value)
    try:
        response = urllib.request.urlopen(http_request, timeout=request.timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        content = bytearray()
        while chunk := response.read1(1 << 16):
            content += chunk
            if time.monotonic() > deadline:
                raise TimeoutError
        encoding = response.headers.get("Content-Encoding")
        return Response(
            response.status, response.reason, bytes(content), content_encoding=encoding
        )


def _fetch_partition(
    fetch: Callable[[dict], dict], at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = (row for batch in batches for row in batch.to_pylist())
    buffer, buffered_chars = [], 0
    for response in _map_concurrently(fetch, endpoints, at_once):
        buffer.append(response)
        buffered_chars += len(response["url"]) + len(response["body"] or "")
        if buffered_chars >= _CHUNK_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer, _RESPONSE_ARROW)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RESPONSE_ARROW)


def _map_concurrently(
    func: Callable[[dict], dict], items: Iterable[dict], max_workers: int
) -> Iterator[dict]:
    """Map ``func`` over ``items`` on ``max_workers`` threads, with bounded read-ahead."""
    with ThreadPoolExecutor(max_workers) as pool:
        pending: deque[Future[dict]] = deque()
        for item in items:
            pending.append(pool.submit(func, item))
            if len(pending) >= 4 * max_workers:
                yield pending.popleft().result()
        yield from (future.result() for future in pending)


def _fetch_one(transport: Transport, timeout: float, endpoint: dict) -> dict:
    headers = _normalize_headers(endpoint.get("headers") or ())
    try:
        response = transport(
            Request(endpoint["url"], headers, timeout, endpoint)
        ).decoded()
    except Exception as error:
        response = Response(error_code=_error_code(error))
    return {
        "batch_id": endpoint["batch_id"],
        "url": endpoint["url"],
        "headers_sent": len(headers),
        "received_at": time.time_ns() // 1_000_000,
        **response._asdict(),
    }


def _normalize_headers(headers: Iterable[dict | tuple | None]) -> dict[str, str]:
    pairs = (
        (h["name"], h["value"]) if isinstance(h, dict) else h for h in headers if h
    )
    return {name: value or "" for name, value in pairs if name is not None}


def _error_code(error: Exception) -> str:
    if isinstance(error, TransportError):
        return error.args[0]
    cause = error.reason if isinstance(error, urllib.error.URLError) else error
    matches = (
        code
        for error_type, code in _ERROR_CODES.items()
        if isinstance(cause, error_type)
    )
    return next(
        matches, "ERR_NETWORK" if isinstance(error, OSError) else type(error).__name__
    )
