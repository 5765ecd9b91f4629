"""Sync from live endpoints into a database that owns the target table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.catalog.contracts import add_contract_issues, filter_unblocked_fetches
from feedweir.distributed.scratch import materialize, scratch_scope
from feedweir.frames import project
from feedweir.operators.dependencies import assign_replay_waves
from feedweir.operators.payloads import FAILED, FAILED_MESSAGE
from feedweir.operators.summaries import build_sync_summary
from feedweir.operators.sync import validate_fetches
from feedweir.plans import DEFAULT_RUN_TIME
from feedweir.sources.database import Database
from feedweir.sources.http import Transport, fetch_payloads
from feedweir.sources.store import TableChange, OutputStore
from feedweir.sources.tables import Inputs, Tables


def sync_live_endpoints(
    spark: SparkSession,
    inputs: Inputs,
    database: Database,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    transport: Transport | None = None,
) -> DataFrame:
    """Run the logged fetches, apply each passing batch to ``database`` and report its counts.

    Skips fetches whose database is missing a required object. Publishes the landed
    ``responses``, the ``procedure_results``, the ``rejects`` and the ``summary``. Returns the
    summary.
    """
    tables = Tables(spark, inputs)
    store = OutputStore(spark, output)
    with scratch_scope():
        fetches = materialize(
            add_contract_issues(tables.calls("fetch"), tables.contracts, tables)
        )
        responses = store.save(
            "responses", fetch_payloads(filter_unblocked_fetches(fetches), transport)
        )
        validated = validate_fetches(fetches, responses, run_time)
        database.stage(validated.updates)
        results = _update_in_waves(database, validated.updates, store)
        database_failures = project(
            results.filter("database_error IS NOT NULL"),
            "batch_id",
            failure_status=f"{FAILED}",
            failure_message=f"'{FAILED_MESSAGE}'",
        )
        summary = build_sync_summary(
            validated.noting(database_failures).verdicts, validated.rejects, results
        )
        store.publish({"rejects": validated.rejects, "summary": summary})
    return store.read("summary")


def _update_in_waves(
    database: Database, updates: DataFrame, store: OutputStore
) -> DataFrame:
    """Apply batches with disjoint ids in parallel and overlapping batches in ``batch_id`` order."""
    waves = materialize(assign_replay_waves(updates.select("batch_id", "id")))
    for wave in range(1, waves.selectExpr("coalesce(max(wave), 1)").first()[0] + 1):
        results = database.update(waves.filter(f"wave = {wave}"))
        store.publish({"procedure_results": TableChange(results, append=wave > 1)})
    return store.read("procedure_results")
