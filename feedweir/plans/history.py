"""Jobs that audit and repair the history of bulk feed updates to the target table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedweir.audits import history, lost_updates
from feedweir.audits.landings import compute_batch_sizes
from feedweir.audits.quality import get_batch_source_days
from feedweir.catalog.contracts import add_contract_issues
from feedweir.distributed.scratch import materialize, scratch_scope
from feedweir.frames import with_columns, union_by_name
from feedweir.functions.times import timestamp_literal
from feedweir.operators import repairs
from feedweir.operators.payloads import unpack_responses
from feedweir.operators.updating import (
    get_feed_updates,
    stage_feed,
    update_open_records,
)
from feedweir.plans import DEFAULT_RUN_TIME
from feedweir.schema import CONTENT_FIELDS, FIELDS
from feedweir.sources.store import OutputStore
from feedweir.sources.tables import Inputs, Tables


def update_change_log(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the ``change_log``: the state before and after every applied update."""
    with scratch_scope():
        change_log = history.build_change_log(
            _load_replacements(Tables(spark, inputs), FIELDS, run_time)
        )
        return OutputStore(spark, output).save("change_log", change_log)


def record_versions(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish the ``versions`` of every target record, each with its effective batch range."""
    tables = Tables(spark, inputs)
    sequences = history.build_record_sequences(tables.feed)
    with scratch_scope():
        updates = get_feed_updates(tables.feed, DEFAULT_RUN_TIME, CONTENT_FIELDS)
        versions = history.record_versions(updates, tables.target, sequences)
        return OutputStore(spark, output).save("versions", versions)


def preview_sync_changes(
    spark: SparkSession, inputs: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Dry-run the feed sync and return its field-level changes without writing anything."""
    tables = Tables(spark, inputs)
    return history.preview_changes(
        get_feed_updates(tables.feed, run_time), tables.target
    )


def net_updates(
    spark: SparkSession, inputs: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the staged rows that produce a net change, to avoid redundant database writes."""
    tables = Tables(spark, inputs)
    changes = history.net_updates(
        get_feed_updates(tables.feed, run_time), tables.target
    )
    return changes.drop("old")


def target_as_of(
    spark: SparkSession,
    inputs: Inputs,
    run_time: datetime = DEFAULT_RUN_TIME,
    days_ago: float = 14,
) -> DataFrame:
    """Return the target with only the logged feed batches requested before a cutoff applied.

    Use this for point-in-time recovery when all feed data since the cutoff is suspect.
    """
    tables = Tables(spark, inputs)
    cutoff = timestamp_literal(run_time - timedelta(days=days_ago))
    prior_batches = tables.batches.filter(f"requested_at < {cutoff}").select("batch_id")
    return update_open_records(
        tables.target, get_feed_updates(tables.feed, run_time, calls=prior_batches)
    )


def stale_overwrites(
    spark: SparkSession, inputs: Inputs, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find updates that overwrote a record with an older version."""
    return history.stale_overwrites(
        _load_replacements(Tables(spark, inputs), FIELDS, run_time)
    )


def status_transitions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the status transitions caused by updates to open records."""
    return history.status_transitions(
        _load_replacements(Tables(spark, inputs), ["status"])
    )


def value_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each batch's change to the total value of open records."""
    tables = Tables(spark, inputs)
    return history.value_reconciliation(
        _load_replacements(tables, ["value"]), tables.target
    )


def skipped_id_backlog(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish the ``backlog`` of closed and unknown ids that the sync silently skips."""
    tables = Tables(spark, inputs)
    backlog = history.summarize_skipped_updates(
        get_feed_updates(tables.feed, run_time), tables.target
    )
    return OutputStore(spark, output).save("backlog", backlog)


def cross_source_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find open records where multiple sources overwrite each other's updates."""
    tables = Tables(spark, inputs)
    batch_sources = tables.batches.select("batch_id", "source_id")
    updates = get_feed_updates(
        tables.feed, DEFAULT_RUN_TIME, CONTENT_FIELDS, batch_sources
    )
    return history.find_source_conflicts(
        updates, tables.target, history.build_record_sequences(tables.feed)
    )


def unrefreshed_open_records(
    spark: SparkSession,
    inputs: Inputs,
    run_time: datetime = DEFAULT_RUN_TIME,
    days: int = 14,
) -> DataFrame:
    """Find open records with no recent feed update, as candidates for closure or follow-up."""
    tables = Tables(spark, inputs)
    request_times = tables.batches.select("batch_id", "requested_at")
    updates = get_feed_updates(tables.feed, run_time, fields=(), calls=request_times)
    return history.find_unrefreshed_records(updates, tables.target, run_time, days)


def daily_open_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the end-of-day count and total value of open records by status."""
    tables = Tables(spark, inputs)
    batch_days = get_batch_source_days(tables.batches).drop("source_id")
    updates = get_feed_updates(
        tables.feed, DEFAULT_RUN_TIME, ["value", "status"], batch_days
    )
    return history.daily_open_totals(updates, batch_days, tables.target)


def trace_lost_updates(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Find open records whose latest delivery of any kind was never applied and needs resending.

    Publishes ``lost_updates``. Each row identifies the batch that was blocked, rejected the
    record or failed, and the batch whose content the record retains after a full run.
    """
    tables = Tables(spark, inputs)
    calls = add_contract_issues(tables.batches, tables.contracts, tables)
    with scratch_scope():
        fetched_rows = unpack_responses(tables.responses)
        deliveries_by_kind = {
            "fetch": lost_updates.get_lenient_deliveries(
                fetched_rows, DEFAULT_RUN_TIME
            ),
            "feed": lost_updates.get_lenient_deliveries(tables.feed, DEFAULT_RUN_TIME),
            "direct": lost_updates.get_strict_deliveries(
                tables.direct_records, DEFAULT_RUN_TIME
            ),
        }
        deliveries = union_by_name(
            *(
                with_columns(df, kind=f"'{kind}'")
                for kind, df in deliveries_by_kind.items()
            )
        )
        unapplied_updates = lost_updates.find_lost_updates(
            deliveries, calls, tables.target
        )
        return OutputStore(spark, output).save("lost_updates", unapplied_updates)


def undo_batch(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    batch_id: int | None = None,
) -> DataFrame:
    """Roll back one batch (by default the largest) from the synced table, keeping all others.

    Publishes the repaired ``target`` and a ``report`` of the restored records. Returns the report.
    """
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    if batch_id is None:
        largest_batch_expr = "coalesce(min(struct(-fetched, batch_id)).batch_id, 0)"
        batch_id = (
            compute_batch_sizes(tables.feed).selectExpr(largest_batch_expr).first()[0]
        )
    with scratch_scope():
        repair = repairs.rollback_batch(
            get_feed_updates(tables.feed, run_time), tables.target, batch_id
        )
        store.publish(repair._asdict())
    return store.read("report")


def salvage_failed_batches(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync the feed, quarantining rows with staging errors instead of failing their batches.

    Publishes the ``target``, a ``quarantine`` of the invalid rows, and a ``report`` on each batch
    that would have failed. Returns the report.
    """
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    staged_fields = (*FIELDS, "raw_value", "raw_last_modified")
    with scratch_scope():
        staged = materialize(stage_feed(tables.feed, run_time, staged_fields))
        repair = repairs.recover_failed_batches(
            staged, compute_batch_sizes(tables.feed), tables.target
        )
        invalid_rows = staged.filter("stage_error IS NOT NULL").drop("batch_fails")
        store.publish({**repair._asdict(), "quarantine": invalid_rows})
    return store.read("report")


def _load_replacements(
    tables: Tables, fields: Sequence[str], run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    sequences = history.build_record_sequences(tables.feed)
    return history.get_updates_with_previous_state(
        get_feed_updates(tables.feed, run_time, fields), tables.target, sequences
    )
