"""Find open records whose latest delivery was never applied, and report the cause.

A *delivery* is a distinct (batch, id) pair. It is ``valid`` if the batch has a row for that id that
passes field validation, and ``unfit`` if that row causes the whole batch to fail.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.frames import alias_aggregates, project
from feedweir.functions.expressions import case_when
from feedweir.operators.cleaning import normalize_records, stage_records
from feedweir.operators.strict import validate_calls
from feedweir.operators.updating import classify_updates
from feedweir.operators.validation import IS_VALID

_LOSS_CAUSE_SQL = case_when(
    [("blocked", "'blocked'"), ("NOT valid", "'rejected'"), ("fails", "'batch_failed'")]
)


def get_lenient_deliveries(feed: DataFrame, run_time: datetime) -> DataFrame:
    """Return deliveries for fetched or bulk rows. Only a delivery's first valid row is staged."""
    staged = stage_records(normalize_records(feed, run_time)).filter("id IS NOT NULL")
    candidates = project(
        staged,
        "batch_id",
        "id",
        claim=f"IF({IS_VALID}, pos, NULL)",
        unfit="stage_error IS NOT NULL",
    )
    return candidates.groupBy("batch_id", "id").agg(
        *alias_aggregates(valid="count(claim) > 0", unfit="min_by(unfit, claim)")
    )


def get_strict_deliveries(records: DataFrame, run_time: datetime) -> DataFrame:
    """Return deliveries for direct calls, which fail as a whole instead of rejecting single rows."""
    validated = validate_calls(records, run_time).filter("id IS NOT NULL")
    return project(
        validated, "batch_id", "id", valid="true", unfit="batch_fails"
    ).distinct()


def find_lost_updates(
    deliveries: DataFrame, calls: DataFrame, target: DataFrame
) -> DataFrame:
    """Find open ids that were not updated by the latest batch that delivered them.

    ``deliveries`` include the ``kind`` of their table, and count only if ``calls`` logs their batch
    with the same kind. ``calls`` includes the ``issues`` that block a fetch. The result contains the
    latest batch and its ``cause``, the last applied batch, the number of deliveries ``missed`` since
    then, and their earliest request time.
    """
    deliveries = materialize(deliveries)
    join_keys = ["batch_id", "kind"]
    failed_batches = project(
        deliveries.filter("unfit"), *join_keys, fails="true"
    ).distinct()
    call_statuses = project(
        calls.join(failed_batches, join_keys, "left"),
        *join_keys,
        "source_id",
        "requested_at",
        "fails",
        blocked="kind = 'fetch' AND size(issues) > 0",
    )
    open_deliveries = classify_updates(deliveries, target).filter("outcome = 'updated'")
    logged_deliveries = join_lookup(open_deliveries, call_statuses, join_keys)
    classified = materialize(
        project(
            logged_deliveries,
            "id",
            *join_keys,
            "source_id",
            "requested_at",
            cause=_LOSS_CAUSE_SQL,
        )
    )
    applied_by_id = classified.filter("cause IS NULL").groupBy("id")
    last_applied = applied_by_id.agg(
        *alias_aggregates(applied_batch_id="max(batch_id)")
    )
    lost_updates = (
        join_lookup(classified.filter("cause IS NOT NULL"), last_applied, "id", "left")
        .filter("applied_batch_id IS NULL OR batch_id > applied_batch_id")
        .groupBy("id", "applied_batch_id")
        .agg(
            *alias_aggregates(
                latest="max(struct(batch_id, kind, source_id, cause))",
                missed="count(*)",
                missed_since="min(requested_at)",
            )
        )
    )
    return lost_updates.select(
        "id", "latest.*", "applied_batch_id", "missed", "missed_since"
    )
