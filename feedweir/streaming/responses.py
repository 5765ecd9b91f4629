"""Streaming jobs over fetched responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.functions.expressions import case_when
from feedweir.functions.times import seconds_between, utc_hour
from feedweir.operators.payloads import (
    FAILED,
    TIMED_OUT,
    UPSTREAM_ERROR,
    classify_responses,
)
from feedweir.operators.sync import validate_responses
from feedweir.sources.http import TIMEOUT_SECONDS
from feedweir.sources.store import TableChange, OutputStore
from feedweir.streaming.ledger import LedgeredSync
from feedweir.streaming.running import start


def sync_responses(
    responses: DataFrame,
    sync: LedgeredSync,
    run_time: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each response to the stored target as it arrives, skipping those already in the ledger."""

    def process_micro_batch(micro_batch: DataFrame) -> None:
        sync.finish(
            validate_responses(
                sync.unfinished(micro_batch, is_increment=True), run_time
            )
        )

    return start(responses, sync.store, process_micro_batch, every)


def monitor_fetch_health(
    responses: DataFrame,
    batches: DataFrame,
    store: OutputStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``fetch_health`` table: response counts by outcome per source and UTC arrival hour."""
    classified = project(
        classify_responses(responses),
        "batch_id",
        "failure_status",
        "elements",
        hour_start=utc_hour("received_at"),
    )
    hourly_stats = (
        classified.dropDuplicates(["batch_id"])
        .join(batches.select("batch_id", "source_id"), "batch_id")
        .groupBy("source_id", "hour_start")
        .agg(
            *alias_aggregates(
                answered="count(*)",
                usable="count_if(failure_status IS NULL)",
                timeouts=f"count_if(failure_status = {TIMED_OUT})",
                upstream_errors=f"count_if(failure_status = {UPSTREAM_ERROR})",
                other_failures=f"count_if(failure_status = {FAILED})",
                records="coalesce(sum(elements), 0)",
            )
        )
    )

    def process_micro_batch(updates: DataFrame) -> None:
        store.publish(
            {"fetch_health": TableChange(updates, keys=["source_id", "hour_start"])}
        )

    return start(hourly_stats, store, process_micro_batch, every)


def monitor_overdue_requests(
    batches: DataFrame,
    responses: DataFrame,
    store: OutputStore,
    timeout: float = TIMEOUT_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``overdue`` table: fetches that are still ``unanswered`` or were answered ``late``.

    A stream-stream outer join would require a watermark. The streams are instead unioned and
    aggregated by batch, so either side may arrive first and an on-time response removes its fetch
    from the table.
    """
    requests = batches.filter("kind = 'fetch'").select(
        "batch_id", "source_id", "requested_at"
    )
    agg_exprs = {
        name: f"max({name})" for name in ("source_id", "requested_at", "received_at")
    }
    calls = union_by_name(requests, responses.select("batch_id", "received_at"))
    state_expr = case_when(
        [
            ("received_at IS NULL", "'unanswered'"),
            (f"{seconds_between('requested_at', 'received_at')} > {timeout}", "'late'"),
        ]
    )
    request_states = with_columns(
        calls.groupBy("batch_id").agg(*alias_aggregates(**agg_exprs)), state=state_expr
    )

    def process_micro_batch(updates: DataFrame) -> None:
        store.publish(
            {
                "overdue": TableChange(
                    updates, keys=["batch_id"], visible="state IS NOT NULL"
                )
            }
        )

    return start(request_states, store, process_micro_batch, every)
