"""Jobs that sync batches into the target table.

Unless noted otherwise, each job publishes three tables: the updated ``target``, all ``rejects``
with their raw fields, and a ``summary`` with one row per batch.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedweir.catalog.contracts import add_contract_issues, filter_unblocked_fetches
from feedweir.distributed.joins import join_lookup, only_batches, without_batches
from feedweir.distributed.scratch import materialize, scratch_scope
from feedweir.distributed.skew import Transform, unchanged
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.functions.times import timestamp_literal
from feedweir.operators import updating
from feedweir.operators.payloads import FAILED, IS_DELIVERED
from feedweir.operators.sync import (
    ValidatedBatches,
    screen_direct,
    screen_feed,
    validate_fetches,
    validate_responses,
)
from feedweir.plans import DEFAULT_RUN_TIME
from feedweir.schema import FIELDS
from feedweir.session import run_concurrently
from feedweir.sources import http, landing
from feedweir.sources.store import Commit, OutputStore
from feedweir.sources.tables import Inputs, Tables
from feedweir.streaming.ledger import LedgeredSync

DEFAULT_FIRST_RUN_CUTOFF = datetime(2024, 12, 15, tzinfo=UTC)


def check_fetch_and_sync(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    transport: http.Transport = http.replay_compressed,
) -> DataFrame:
    """Validate the database contracts, run the unblocked fetches, and sync the responses.

    The decoded responses are published as ``responses``, in one commit with the other three tables.
    Returns each fetch's summary with a ``requested`` flag, the body's SHA-256, and the count and
    total value of the records last written by that fetch. A fetch without a URL fails.

    By default, the responses recorded in the inputs are replayed. Pass
    :func:`feedweir.sources.http.http_get` as the transport to send real HTTP requests.
    """
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    with scratch_scope():
        fetches = materialize(
            add_contract_issues(tables.calls("fetch"), tables.contracts, tables)
        )
        responses = materialize(
            http.fetch_logged_requests(
                filter_unblocked_fetches(fetches), transport, tables
            )
        )
        result = validate_fetches(fetches, responses, run_time).apply_to(tables.target)
        store.publish({**vars(result), "responses": responses})
    summary = store.read("summary")
    response_digests = project(
        store.read("responses"), "batch_id", "url", body_sha256="sha2(body, 256)"
    )
    return project(
        _add_last_write_totals(
            summary.join(response_digests, "batch_id", "left"), store.read("target")
        ),
        "batch_id",
        "url IS NOT NULL AS requested",
        "body_sha256",
        *summary.columns[1:],
        "surviving",
        "surviving_value",
    )


def fetch_and_update_records(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync the responses to all logged fetches and return each fetch's summary.

    A fetch is blocked if its database lacks a required object, and fails if its response is missing
    or invalid. Neither case modifies the target or affects the other fetches.
    """
    tables = Tables(spark, inputs)
    with scratch_scope():
        return _publish(
            _validate_logged_fetches(tables, run_time), tables.target, output
        )


def sync_feed_records(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync the bulk feed with lenient validation; return a summary per batch, even empty ones."""
    tables = Tables(spark, inputs)
    with scratch_scope():
        validated = screen_feed(tables.feed, run_time).noting(tables.calls("feed"))
        return _publish(validated, tables.target, output)


def update_open_records(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply each direct call's records atomically with strict validation and return its counts."""
    tables = Tables(spark, inputs)
    with scratch_scope():
        validated = screen_direct(tables.direct_records, run_time).noting(
            tables.calls("direct")
        )
        return _publish(validated, tables.target, output).drop("fetched", "errors")


def sync_all_batches(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply every logged batch of any kind in ``batch_id`` order and return the updated target."""
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    feed_ids, direct_ids = (
        tables.calls(kind).select("batch_id") for kind in ("feed", "direct")
    )
    records = tables.direct_records
    with scratch_scope():
        fetch_batches, feed_batches, direct_batches = run_concurrently(
            spark,
            partial(_validate_logged_fetches, tables, run_time),
            partial(
                screen_feed,
                tables.feed,
                run_time,
                partial(only_batches, batches=feed_ids),
            ),
            partial(
                screen_direct,
                records,
                run_time,
                partial(only_batches, batches=direct_ids),
            ),
        )
        validated = (fetch_batches + feed_batches + direct_batches).noting(
            feed_ids, direct_ids
        )
        store.publish(vars(validated.apply_to(tables.target)))
    return store.read("target")


def merge_feed_into_target(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the bulk feed into the open records; publish and return only the updated ``target``."""
    tables = Tables(spark, inputs)
    updates = updating.get_feed_updates(tables.feed, run_time)
    merged = updating.update_open_records(tables.target, updates).drop("last_batch_id")
    return OutputStore(spark, output).save("target", merged)


def merge_newest_wins(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge a backfill without overwriting newer records; publish and return the ``target``."""
    tables = Tables(spark, inputs)
    updates = updating.get_feed_updates(tables.feed, run_time)
    merged = updating.update_open_records(tables.target, updates, newest_wins=True)
    return OutputStore(spark, output).save("target", merged)


def sync_landing_folder(
    spark: SparkSession,
    inputs: Inputs,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync the ``<batch_id>.json`` files under a folder and return the records they updated.

    Also publishes ``failed_files``: those that are misnamed, unreadable or have an invalid record.
    """
    store = OutputStore(spark, output)
    with scratch_scope():
        listing = landing.list_files(spark, folder)
        validated = validate_responses(landing.read_batches(listing, folder), run_time)
        misnamed = with_columns(
            listing.filter("batch_id IS NULL"),
            failure_status=f"{FAILED}",
            failure_message="'Not named for a batch'",
        )
        failed = join_lookup(listing, validated.failures(), "batch_id")
        result = validated.apply_to(Tables(spark, inputs).target)
        store.publish({**vars(result), "failed_files": union_by_name(failed, misnamed)})
    updated = store.read("target").filter("last_batch_id IS NOT NULL")
    return updated.select("id", *FIELDS, "last_batch_id")


def sync_landed_files(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    shards: int = landing.DEFAULT_SHARDS,
) -> DataFrame:
    """Write each delivered response body to a file under ``<output>/landing`` and sync that folder.

    Choose ``shards`` so that no subfolder gets more than a few hundred thousand files.
    """
    root = OutputStore(spark, output).root
    delivered = Tables(spark, inputs).responses.filter(IS_DELIVERED)
    landing.land_bodies(delivered, f"{root}/landing", shards)
    return sync_landing_folder(spark, inputs, f"{root}/landing", root, run_time)


def sync_new_batches(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync the bulk batches not yet in the ``ledger`` under ``output`` and return the ledger.

    Safe to run on a schedule and to restart. A batch must have fully landed before it is synced.
    """
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    _sync_pending_batches(store, tables.feed, tables.target, run_time)
    return store.read("ledger")


def resume_sync_after_stop(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    cutoff: datetime = DEFAULT_FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Simulate a crash and recovery of :func:`sync_new_batches` and return each batch's outcome.

    The first run syncs the batches that had fully landed before ``cutoff``. The second reads the
    whole feed but is interrupted between write and commit. The third recovers from the output
    folder alone and completes. ``surviving`` counts the final target rows last written by a batch.
    """
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    feed, target = tables.feed, tables.target
    late_batches = (
        feed.filter(f"received_at >= {timestamp_literal(cutoff)}")
        .select("batch_id")
        .distinct()
    )
    exclude_late_batches = partial(without_batches, batches=materialize(late_batches))
    _sync_pending_batches(store, feed, target, run_time, exclude_late_batches)
    with suppress(InterruptedError):
        _sync_pending_batches(
            _FailBeforeCommitStore(spark, store.root), feed, target, run_time
        )
    _sync_pending_batches(OutputStore(spark, store.root), feed, target, run_time)
    return project(
        _add_last_write_totals(store.read("ledger"), store.read("target")),
        "batch_id",
        "run = 1 AS in_first_run",
        "fetched",
        "updated",
        "skipped",
        "failure_status",
        "surviving",
    )


class _FailBeforeCommitStore(OutputStore):
    """A store that simulates a crash after all data is written but before it is committed."""

    def _commit(self, commit: Commit) -> None:
        raise InterruptedError(f"Stopped before commit {commit.number}")


def _sync_pending_batches(
    store: OutputStore,
    feed: DataFrame,
    initial_target: DataFrame,
    run_time: datetime,
    choose: Transform = unchanged,
) -> None:
    sync = LedgeredSync(store, initial_target)
    with scratch_scope():
        sync.finish(screen_feed(feed, run_time, lambda df: sync.unfinished(choose(df))))


def _add_last_write_totals(batches: DataFrame, target: DataFrame) -> DataFrame:
    """Add the count and total value of the ``target`` rows last written by each batch."""
    by_batch = target.filter("last_batch_id IS NOT NULL").groupBy("last_batch_id")
    totals = by_batch.agg(
        *alias_aggregates(rows="count(*)", worth="sum(CAST(value AS DECIMAL(18,2)))")
    )
    return project(
        batches.join(
            totals.withColumnRenamed("last_batch_id", "batch_id"), "batch_id", "left"
        ),
        *batches.columns,
        surviving="coalesce(rows, 0)",
        surviving_value="coalesce(worth, 0)",
    )


def _validate_logged_fetches(tables: Tables, run_time: datetime) -> ValidatedBatches:
    fetches = add_contract_issues(tables.calls("fetch"), tables.contracts, tables)
    return validate_fetches(fetches, tables.responses, run_time)


def _publish(
    validated: ValidatedBatches, target: DataFrame, output: str | None
) -> DataFrame:
    store = OutputStore(target.sparkSession, output)
    store.publish(vars(validated.apply_to(target)))
    return store.read("summary")
