"""Offline tests for HTTP requests and the live sync. All hosts and credentials are fake."""

from __future__ import annotations

import gzip
import io
import json
import sqlite3
import threading
import urllib.error
import urllib.request
import zlib
from contextlib import closing
from decimal import Decimal
from socket import gaierror

import pyarrow as pa
import pytest

from feedweir.plans.live import sync_live_endpoints
from feedweir.plans.sync import check_fetch_and_sync
from feedweir.sources import http
from feedweir.sources.database import Database
from feedweir.sources.store import OutputStore
from tests.support import RUN_TIME, make_df, rows, write_tables


class StubResponse(io.BytesIO):
    status, reason, headers = 200, "OK", {}


def get(monkeypatch, opener, url="https://a.example", headers=None, timeout=30):
    monkeypatch.setattr(urllib.request, "urlopen", opener)
    return http.http_get(http.Request(url, headers or {}, timeout, {}))


def test_get_sends_headers_but_omits_credentials_on_redirect(monkeypatch):
    def opener(request, timeout):
        assert (request.get_method(), timeout) == ("GET", 30)
        assert request.headers == {"Accept": "text/plain"}
        assert request.unredirected_hdrs == {"Authorization": "made-up"}
        return StubResponse("[1]".encode("utf-8-sig"))

    headers = {"Accept": "text/plain", "authorization": "made-up"}
    assert get(monkeypatch, opener, headers=headers) == http.Response(200, "OK", "[1]")


def test_http_error_status_is_returned_as_response(monkeypatch):
    def opener(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 503, "Busy", {}, StubResponse(b"later")
        )

    assert get(monkeypatch, opener) == http.Response(503, "Busy", "later")


def test_reading_body_past_deadline_times_out(monkeypatch):
    with pytest.raises(TimeoutError):
        get(monkeypatch, lambda request, timeout: StubResponse(b"[1]"), timeout=0)


def test_timeout_covers_slow_headers_and_redirects(monkeypatch):
    release_event = threading.Event()

    def opener(request, timeout):
        release_event.wait(60)
        return StubResponse(b"")

    with pytest.raises(TimeoutError):
        get(monkeypatch, opener, timeout=0.05)
    release_event.set()


@pytest.mark.parametrize(
    ("coding", "compress"),
    [
        ("GZip", gzip.compress),
        ("deflate", zlib.compress),
        ("deflate", lambda content: zlib.compress(content, wbits=-zlib.MAX_WBITS)),
        ("br", lambda content: pa.compress(content, "brotli", asbytes=True)),
        (
            "zstd, gzip",
            lambda content: gzip.compress(pa.compress(content, "zstd", asbytes=True)),
        ),
        ("identity", bytes),
    ],
)
def test_decodes_compressed_body(monkeypatch, coding, compress):
    response = StubResponse(compress('["é"]'.encode()))
    response.headers = {"Content-Encoding": coding}
    assert get(monkeypatch, lambda request, timeout: response) == http.Response(
        200, "OK", '["é"]'
    )


@pytest.mark.parametrize("coding", ["gzip", "deflate"])
def test_corrupt_body_returns_encoding_error(coding):
    # The compressed body is deliberately truncated.
    response = http.Response(
        200, "OK", gzip.compress(b"[1]")[:12], content_encoding=coding
    )
    assert response.decoded() == http.Response(200, "OK", error_code="ERR_BAD_ENCODING")


def test_single_run_checks_fetches_syncs_and_publishes(spark, tmp_path):
    def transport(request):
        (tmp_path / f"requested-{request.endpoint['batch_id']}").touch(exist_ok=False)
        body = json.dumps(
            [{"id": 1, "name": request.url, "value": 2.5}, {"id": 0, "name": "x"}]
        )
        return http.Response(
            200, "OK", gzip.compress(body.encode()), content_encoding="gzip"
        )

    urls = {1: "same", 2: "same", 3: None, 4: "blocked"}
    input_dir = write_tables(
        tmp_path / "in",
        batches=[(n, "fetch", 1, RUN_TIME, n, url) for n, url in urls.items()],
        db_contracts=[(4, 1, "T", "p", "@r")],
        target_records=[{"id": 1, "is_open": True}],
    )
    store = OutputStore(spark, str(tmp_path / "out"))
    report = check_fetch_and_sync(spark, input_dir, store.root, transport=transport)
    columns = ("batch_id", "requested", "updated", "failure_status", "surviving_value")
    assert rows(report, *columns) == [
        (1, True, 1, None, 0),
        (2, True, 1, None, 2.5),
        (3, False, None, 500, 0),
        (4, False, 0, None, 0),
    ]
    assert {file.name for file in tmp_path.glob("requested-*")} == {
        "requested-1",
        "requested-2",
    }
    assert store.latest().number == 1
    assert rows(store.read("responses"), "batch_id") == rows(
        store.read("rejects"), "batch_id"
    )
    assert rows(store.read("target"), "name", "last_batch_id") == [("same", 2)]


def test_rejects_file_urls(monkeypatch):
    with pytest.raises(http.TransportError):
        get(monkeypatch, pytest.fail, url="file:///etc/hostname")


def test_failed_requests_produce_error_rows_without_aborting_others(spark):
    def transport(request):
        errors = {
            "slow": urllib.error.URLError(TimeoutError()),
            "unknown": urllib.error.URLError(gaierror()),
            "reset": ConnectionResetError(),
            "bug": ZeroDivisionError(),
        }
        if request.url in errors:
            raise errors[request.url]
        return http.Response(200, "OK", json.dumps([request.headers, request.timeout]))

    urls = ["slow", "unknown", "reset", "bug", "fine", "fine", None]
    schema = "batch_id BIGINT, url STRING, headers MAP<STRING, STRING>"
    endpoints = make_df(
        spark, schema, [(n, url, {"A": "b"}) for n, url in enumerate(urls)]
    )
    assert rows(
        http.fetch_payloads(endpoints, transport), "batch_id", "error_code", "body"
    ) == [
        (0, "ECONNABORTED", None),
        (1, "ENOTFOUND", None),
        (2, "ECONNRESET", None),
        (3, "ZeroDivisionError", None),
        (4, None, '[{"A": "b"}, 30]'),
        (5, None, '[{"A": "b"}, 30]'),
    ]


def make_sqlite_database(path: str) -> Database:
    """Create an SQLite database whose cursors emulate the update stored procedure.

    Emulation is needed because SQLite does not support stored procedures.
    """

    class Cursor(sqlite3.Cursor):
        def execute(self, _sql, params):
            from_clause = "FROM staging s WHERE s.batch_id = ?"
            update_sql = f"UPDATE target SET name = s.name {from_clause} AND s.id = target.id AND is_open"
            updated_count = super().execute(update_sql, params).rowcount
            return super().execute(
                f"SELECT {updated_count}, count(*) - {updated_count} {from_clause}",
                params,
            )

    class Connection(sqlite3.Connection):
        def cursor(self):
            return super().cursor(Cursor)

    def connect():
        sqlite3.register_adapter(Decimal, str)
        return sqlite3.connect(path, timeout=60, factory=Connection)

    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(
            """
            CREATE TABLE staging (
                batch_id, id, name, value, status, at, PRIMARY KEY (batch_id, id));
            CREATE TABLE target (id, name CHECK (name <> 'Refused'), is_open);
            INSERT INTO target VALUES (1, 'Stored', 1), (2, 'Stored', 1), (3, 'Stored', 0);"""
        )
    return Database(
        connect, "REPLACE INTO staging VALUES (?, ?, ?, ?, ?, ?)", "CALL apply(?)", 2
    )


def test_live_sync_applies_batches_in_order_and_reports_database_counts(
    spark, tmp_path
):
    payloads = {
        1: [(1, "First"), (3, "Closed"), (0, "Invalid")],
        2: [(1, "Second")],
        3: [(2, "Refused")],
        4: [],
        5: [(2, "Blocked")],
    }

    def transport(request):
        records = [
            {"id": key, "name": name} for key, name in payloads[int(request.url)]
        ]
        return http.Response(200, "OK", json.dumps(records))

    batches = [(n, "fetch", 1, RUN_TIME, n, str(n)) for n in payloads]
    input_dir = write_tables(
        tmp_path / "in", batches=batches, db_contracts=[(5, 1, "T", "p", "@r")]
    )
    db_path = str(tmp_path / "records.db")
    summary = sync_live_endpoints(
        spark, input_dir, make_sqlite_database(db_path), transport=transport
    )
    assert rows(
        summary, "batch_id", "fetched", "updated", "skipped", "failure_status"
    ) == [
        (1, 3, 1, 2, None),
        (2, 1, 1, 0, None),
        (3, None, None, None, 500),
        (4, 0, 0, 0, None),
        (5, 0, 0, 0, None),
    ]
    with closing(sqlite3.connect(db_path)) as connection:
        names = connection.execute("SELECT name FROM target ORDER BY id").fetchall()
    assert names == [("Second",), ("Stored",), ("Stored",)]
