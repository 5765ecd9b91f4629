"""Per-batch sync summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name

# Maximum number of error messages per summary row. The reject table always contains all of them.
MAX_ERRORS = 1000

# Rejects in a skewed batch are counted in blocks of 2^15 positions.
_BLOCK_BITS = 15


def update_counts(outcomes: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Count the ``updated``, ``skipped``, ``closed`` and ``missing`` rows per batch.

    ``unfit`` counts rows with a ``stage_error``. Every batch in ``batches`` gets a row, even if it
    is empty.
    """
    has_stage_error = (
        "stage_error IS NOT NULL" if "stage_error" in outcomes.columns else "false"
    )
    rows = project(outcomes, "batch_id", "outcome", unfit=has_stage_error)
    if batches is not None:
        rows = union_by_name(rows, batches.select("batch_id"))
    return rows.groupBy("batch_id").agg(
        *alias_aggregates(
            updated="count_if(outcome = 'updated')",
            skipped="count_if(outcome <> 'updated')",
            closed="count_if(outcome = 'closed')",
            missing="count_if(outcome = 'missing')",
            unfit="count_if(unfit)",
        )
    )


def prune_rejects(rejects: DataFrame, max_errors: int) -> DataFrame:
    """Keep only the position blocks that contain each batch's first ``max_errors`` rejects.

    Without pruning, every task reading part of a skewed batch would send its local top N to the
    single task that computes the final ranking.
    """
    blocks = with_columns(rejects, block=f"shiftright(pos, {_BLOCK_BITS})")
    preceding_count = "sum(count) OVER (PARTITION BY batch_id ORDER BY block) - count"
    block_offsets = with_columns(
        blocks.groupBy("batch_id", "block").count(), before=preceding_count
    )
    return join_lookup(
        blocks,
        block_offsets.filter(f"before < {max_errors}"),
        ["batch_id", "block"],
        "semi",
    )


def build_sync_summary(
    batch_statuses: DataFrame,
    rejects: DataFrame,
    counts: DataFrame,
    max_errors: int = MAX_ERRORS,
    whole_batches: bool = False,
) -> DataFrame:
    """Summarize each batch with ``fetched``, ``updated``, ``skipped``, ``errors`` and any failure.

    ``batch_statuses`` holds batch-level metadata: existence, failures and blocking ``issues``. A
    blocked batch reports zero counts and its issues. A failed batch reports only its failure.
    ``counts`` is summed per batch to get the ``updated`` and ``skipped`` totals for accepted rows.
    Rejects also count as skipped, and are the only rows that produce an error message.
    Set ``whole_batches`` if every batch fits in a single task, to skip reject pruning.
    """
    totals = (
        union_by_name(
            counts,
            project(rejects, "batch_id", skipped="1"),
            batch_statuses.select("batch_id"),
        )
        .groupBy("batch_id")
        .agg(
            *alias_aggregates(
                updated="coalesce(sum(updated), 0)", skipped="coalesce(sum(skipped), 0)"
            )
        )
    )
    reported_errors = project(
        rejects if whole_batches else prune_rejects(rejects, max_errors),
        "batch_id",
        "pos",
        "message",
        line="row_number() OVER (PARTITION BY batch_id ORDER BY pos)",
    ).filter(f"line <= {max_errors}")
    error_messages = reported_errors.groupBy("batch_id").agg(
        *alias_aggregates(
            lines="sort_array(collect_list(struct(pos, message))).message"
        )
    )
    failed_or_blocked = batch_statuses.filter(
        "failure_status IS NOT NULL OR size(issues) > 0"
    ).distinct()
    return project(
        totals.join(error_messages, "batch_id", "left").join(
            failed_or_blocked, "batch_id", "left"
        ),
        "batch_id",
        fetched="IF(failure_status IS NULL, updated + skipped, NULL)",
        updated="IF(failure_status IS NULL, updated, NULL)",
        skipped="IF(failure_status IS NULL, skipped, NULL)",
        errors="IF(failure_status IS NULL, coalesce(issues, lines, array()), NULL)",
        failure_status="failure_status",
        failure_message="failure_message",
    )
