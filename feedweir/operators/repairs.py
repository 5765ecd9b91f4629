"""Repair a synced table by rolling back a batch or recovering valid rows from failed batches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from feedweir.distributed.scratch import materialize
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.functions.expressions import struct_of
from feedweir.operators.summaries import update_counts
from feedweir.operators.updating import (
    filter_open_records,
    update_open_records,
    classify_updates,
)
from feedweir.schema import FIELDS


class RepairResult(NamedTuple):
    """The full repaired target table and a report of the changes."""

    target: DataFrame
    report: DataFrame


def rollback_batch(
    updates: DataFrame, target: DataFrame, batch_id: int
) -> RepairResult:
    """Replay ``updates``, excluding one batch, onto ``target``, the pre-update snapshot.

    The report lists each record last written by that batch, with its restored state.
    ``restored_from`` is the batch that supplied the state, or null for the original target row.
    """
    latest_other_update = (
        f"max(IF(batch_id = {batch_id}, NULL, {struct_of(['batch_id', *FIELDS])}))"
    )
    aggregates = alias_aggregates(
        other=latest_other_update, undone=f"max(batch_id) = {batch_id}"
    )
    latest = materialize(updates.groupBy("id").agg(*aggregates))
    remaining = latest.filter("other IS NOT NULL").select("id", "other.*", "undone")
    affected = filter_open_records(target).join(latest.filter("undone"), "id", "semi")
    restored = update_open_records(affected, remaining.filter("undone"))
    return RepairResult(
        update_open_records(target, remaining),
        project(restored, "id", *FIELDS, restored_from="last_batch_id"),
    )


def recover_failed_batches(
    staged: DataFrame, batch_sizes: DataFrame, target: DataFrame
) -> RepairResult:
    """Apply every row without a staging error, including rows from failed batches.

    The report accounts for every row of each failed batch. A recovered row is ``superseded`` if a
    higher batch has a successfully staged row with the same id, and ``applied`` otherwise.
    """
    valid = staged.filter("stage_error IS NULL")
    failed = with_columns(
        staged.filter("batch_fails"), id="IF(stage_error IS NULL, id, NULL)"
    )
    last_writes = valid.groupBy("id").agg(
        *alias_aggregates(
            batch_id="max(batch_id)", batch_fails="max_by(batch_fails, batch_id)"
        )
    )
    applied = update_counts(classify_updates(last_writes.filter("batch_fails"), target))
    counts = (
        update_counts(classify_updates(failed, target))
        .join(batch_sizes, "batch_id")
        .join(project(applied, "batch_id", applied="updated"), "batch_id", "left")
    )
    report = project(
        counts,
        "batch_id",
        "fetched",
        rejected="fetched - updated - skipped",
        unfit="unfit",
        not_open="skipped - unfit",
        superseded="updated - coalesce(applied, 0)",
        applied="coalesce(applied, 0)",
    )
    return RepairResult(update_open_records(target, valid), report)
