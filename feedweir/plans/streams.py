"""Streaming jobs run as backfills over stored tables.

Each replays its input in ``increments`` by arrival time, restarting the job between them, and
returns the final state of the output table. To consume a live directory instead, pass a stream from
:func:`feedweir.streaming.running.read_stream` to the same job in :mod:`feedweir.streaming`.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedweir.frames import project, union_by_name
from feedweir.plans import DEFAULT_RUN_TIME
from feedweir.schema import ROW_KEY
from feedweir.sources.store import OutputStore
from feedweir.sources.tables import Inputs, Tables
from feedweir.streaming import bursts, feed, responses
from feedweir.streaming.ledger import LedgeredSync
from feedweir.streaming.running import DEFAULT_INCREMENTS, replay

# Number of increments between full rewrites of the streaming target.
COMPACTION_INTERVAL = 16


def stream_sync_responses(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Update the target, rejects and ledger as responses arrive, and return the target."""
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    sync = LedgeredSync(store, tables.target, COMPACTION_INTERVAL)
    job = partial(responses.sync_responses, sync=sync, run_time=run_time)
    replay({"responses": tables.responses}, store, job, increments)
    sync.flush()
    return store.read("target")


def stream_fetch_health(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Count usable responses, timeouts and other failures per source and hour."""
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    job = partial(responses.monitor_fetch_health, batches=tables.batches, store=store)
    replay({"responses": tables.responses}, store, job, increments)
    return store.read("fetch_health")


def stream_overdue_requests(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Join requests to responses and list the fetches with no response within the timeout."""
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    job = partial(responses.monitor_overdue_requests, store=store)
    request_events = tables.batches.select(
        "batch_id", "kind", "source_id", "requested_at"
    )
    response_events = tables.responses.select("batch_id", "received_at")
    replay(
        {"batches": request_events, "responses": response_events},
        store,
        job,
        increments,
    )
    return store.read("overdue")


def stream_feed_progress(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Incrementally update each bulk batch's sync counts as its rows arrive."""
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    job = partial(
        feed.track_progress, target=tables.target, store=store, run_time=run_time
    )
    replay({"feed": tables.feed}, store, job, increments)
    return store.read("progress")


def stream_quarantine_rows(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Route each incoming feed row once to ``clean`` or ``quarantine``, and return their union."""
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    job = partial(feed.route_rows, store=store, run_time=run_time)
    replay({"feed": tables.feed}, store, job, increments)
    key_columns = ("batch_id", "pos", "id")
    return union_by_name(
        project(
            store.read("quarantine"),
            *key_columns,
            route="'quarantine'",
            reasons="reasons",
        ),
        project(store.read("clean"), *key_columns, route="'clean'", reasons="array()"),
    )


def stream_record_bursts(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Detect records sent by three or more batches with gaps of at most one hour."""
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    feed_events = tables.feed.select(*ROW_KEY, "id", "received_at")
    replay(
        {"feed": feed_events},
        store,
        partial(bursts.spot_bursts, store=store),
        increments,
    )
    return store.read("bursts")
