"""Reconstruct the history lost to overwrites: earlier record states and what replaced them.

``updates`` holds the staged rows of successful batches, at most one per id and batch. Updates are
applied in ``batch_id`` order, and only to open records.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.distributed.sequences import (
    KeyedSequences,
    next_non_null,
    previous_non_null,
    add_running_total,
    sum_before,
)
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.functions.expressions import all_matching_cases, struct_of
from feedweir.functions.times import timestamp_literal, iso_text, utc_day
from feedweir.operators.cleaning import select_rows_with_valid_id
from feedweir.operators.updating import (
    get_latest_updates,
    filter_open_records,
    classify_updates,
)
from feedweir.schema import CONTENT_FIELDS, FIELDS

TOTAL_TYPE = "DECIMAL(28,2)"


def build_record_sequences(feed: DataFrame) -> KeyedSequences:
    """Build per-id sequences ordered by batch, with skew handling for hot ids in ``feed``."""
    return KeyedSequences(
        feed,
        "id",
        "batch_id",
        derive=lambda df: select_rows_with_valid_id(df, "batch_id"),
    )


def build_record_states(
    updates: DataFrame, target: DataFrame, sequences: KeyedSequences
) -> DataFrame:
    """Return each record's state history: its target row, then each applied update.

    The target row has a null ``batch_id``. ``old`` holds the previous state and its ``batch_id``.
    Target rows and updates are unioned and sorted together to avoid a join.
    """
    fields = [field for field in FIELDS if field in updates.columns]
    states = sequences.scan(
        union_by_name(
            target.select("id", "is_open", *fields),
            updates.select("id", "batch_id", *fields),
        ),
        old=previous_non_null(struct_of(["batch_id", *fields])),
        applies=previous_non_null("is_open"),
    )
    return states.filter("batch_id IS NULL OR applies").drop("is_open", "applies")


def get_updates_with_previous_state(
    updates: DataFrame, target: DataFrame, sequences: KeyedSequences
) -> DataFrame:
    """Return applied updates with the ``old`` state they replace. See :func:`build_record_states`."""
    return build_record_states(updates, filter_open_records(target), sequences).filter(
        "batch_id IS NOT NULL"
    )


def build_change_log(applied_updates: DataFrame) -> DataFrame:
    """Return each update's old and new content and the list of ``changed`` fields."""
    old_new_cols = {
        f"{side}_{field}": f"{prefix}{field}"
        for field in CONTENT_FIELDS
        for side, prefix in (("old", "old."), ("new", ""))
    }
    changed_expr = all_matching_cases(
        (_any_field_changed(field), f"'{field}'") for field in FIELDS
    )
    return project(
        applied_updates, "id", "batch_id", **old_new_cols, changed=changed_expr
    )


def stale_overwrites(applied_updates: DataFrame) -> DataFrame:
    """Return updates whose ``updated_at`` is older than that of the state they overwrite."""
    return project(
        applied_updates.filter("updated_at < old.updated_at"),
        "id",
        "batch_id",
        replaced_batch_id="old.batch_id",
        replaced_at="old.updated_at",
        updated_at="updated_at",
        content_changed=_any_field_changed(*CONTENT_FIELDS),
    )


def record_versions(
    updates: DataFrame, target: DataFrame, sequences: KeyedSequences
) -> DataFrame:
    """Build an SCD Type 2 history: the target row, then each update that changes its content."""
    versions = build_record_states(updates, target, sequences).filter(
        f"old IS NULL OR {_any_field_changed(*CONTENT_FIELDS)}"
    )
    numbered = sequences.scan(
        versions.drop("old"), earlier=sum_before("1"), until=next_non_null("batch_id")
    )
    return numbered.selectExpr(
        "id",
        "int(earlier + 1) AS version",
        *CONTENT_FIELDS,
        "batch_id AS from_batch_id",
        "until AS to_batch_id",
        "until IS NULL AS is_current",
    )


def status_transitions(applied_updates: DataFrame) -> DataFrame:
    """Count ``updates`` and distinct ``records`` per status transition.

    ``share`` is the transition's fraction of all updates with the same old status.
    """
    # Wrap the status in a struct to make the join key null-safe.
    transitions = project(
        applied_updates, "id", origin="struct(old.status)", new_status="status"
    )
    count_aggs = alias_aggregates(updates="count(*)", records="count(DISTINCT id)")
    transition_counts = materialize(
        transitions.groupBy("origin", "new_status").agg(*count_aggs)
    )
    origin_totals = transition_counts.groupBy("origin").agg(
        *alias_aggregates(departures="sum(updates)")
    )
    return join_lookup(transition_counts, origin_totals, "origin").selectExpr(
        "origin.status AS old_status",
        "new_status",
        "updates",
        "records",
        "updates / departures AS share",
    )


def value_reconciliation(applied_updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the value written and overwritten per batch, and the running ``open_total``."""
    value_aggs = alias_aggregates(
        updated="count(*)",
        value_in=f"sum(CAST(value AS {TOTAL_TYPE}))",
        value_out=f"sum(CAST(coalesce(old.value, 0) AS {TOTAL_TYPE}))",
    )
    per_batch = materialize(applied_updates.groupBy("batch_id").agg(*value_aggs))
    running_totals, _ = add_running_total(
        per_batch, "batch_id", "value_in - value_out", "moved"
    )
    opening_total = filter_open_records(target).selectExpr(
        f"coalesce(sum(CAST(value AS {TOTAL_TYPE})), 0)"
    )
    return project(
        running_totals.withColumn("opening", opening_total.scalar()),
        "batch_id",
        "updated",
        value_in=f"CAST(value_in AS {TOTAL_TYPE})",
        value_out=f"CAST(value_out AS {TOTAL_TYPE})",
        open_total=f"CAST(opening + moved AS {TOTAL_TYPE})",
    )


def net_updates(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the minimal updates that produce the same final ``target``, with their ``old`` fields.

    Keeps the latest update for each open record, unless it matches the target row.
    """
    target_states = project(filter_open_records(target), "id", old=struct_of(FIELDS))
    return (
        get_latest_updates(updates)
        .join(target_states, "id")
        .filter(_any_field_changed(*FIELDS))
    )


def preview_changes(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per open record and field that would change, with both values as strings."""

    def build_diff_struct(field: str) -> str:
        as_text = iso_text if field == "updated_at" else "string({})".format
        return f"""struct('{field}' AS field,
            {as_text(f"old.{field}")} AS old_text, {as_text(field)} AS new_text)"""

    changes_expr = all_matching_cases(
        (_any_field_changed(field), build_diff_struct(field)) for field in FIELDS
    )
    return net_updates(updates, target).selectExpr(
        "id", f"inline({changes_expr})", "batch_id"
    )


def summarize_skipped_updates(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the update count, first and last batch, and latest content per closed or unknown id."""
    per_id = updates.groupBy("id").agg(
        *alias_aggregates(
            times_sent="count(*)",
            first_batch_id="min(batch_id)",
            last=f"max(struct(batch_id AS last_batch_id, {', '.join(FIELDS)}))",
        )
    )
    skipped = classify_updates(per_id, target).filter("outcome <> 'updated'")
    return skipped.selectExpr("id", "outcome", "times_sent", "first_batch_id", "last.*")


def find_source_conflicts(
    updates: DataFrame, target: DataFrame, sequences: KeyedSequences
) -> DataFrame:
    """Find open records updated by multiple sources. ``updates`` must include ``source_id``.

    ``handovers`` counts updates whose source differs from the previous update's, and ``conflicts``
    counts those that also change the content.
    """
    with_previous = sequences.scan(
        updates, old=previous_non_null(struct_of(["source_id", *CONTENT_FIELDS]))
    )
    per_id = with_previous.groupBy("id").agg(
        *alias_aggregates(
            sources="count(DISTINCT source_id)",
            updates="count(*)",
            handovers="count_if(source_id <> old.source_id)",
            conflicts=f"count_if(source_id <> old.source_id AND {_any_field_changed(*CONTENT_FIELDS)})",
            last_source_id="max_by(source_id, batch_id)",
        )
    )
    return per_id.filter("sources > 1").join(
        filter_open_records(target).select("id"), "id"
    )


def find_unrefreshed_records(
    updates: DataFrame, target: DataFrame, run_time: datetime, lookback_days: int
) -> DataFrame:
    """Find open records with no update requested in the ``lookback_days`` before ``run_time``.

    ``idle_days`` is measured from the latest ``requested_at``, falling back to the target's
    ``updated_at`` if the record was never refreshed.
    """
    refreshes = updates.groupBy("id").agg(
        *alias_aggregates(last_refreshed_at="max(requested_at)")
    )
    is_recent = f"last_refreshed_at >= {timestamp_literal(run_time - timedelta(days=lookback_days))}"
    stale_records = (
        filter_open_records(target)
        .join(refreshes, "id", "left")
        .filter(f"({is_recent}) IS NOT TRUE")
    )
    last_refresh_day = utc_day("coalesce(last_refreshed_at, updated_at)")
    idle_days_expr = (
        f"datediff({utc_day(timestamp_literal(run_time))}, {last_refresh_day})"
    )
    return project(stale_records, "id", "last_refreshed_at", idle_days=idle_days_expr)


def daily_open_totals(
    updates: DataFrame, days: DataFrame, target: DataFrame
) -> DataFrame:
    """Compute the end-of-day count and value of open records per status and ``day`` in ``days``.

    Each update includes its effective ``day``. To avoid a cross join of records and days, each change
    becomes a negative delta for the old status and a positive delta for the new one. Deltas are
    summed per day and accumulated on top of the target totals. In both windows, each partition has
    at most one row per day.
    """
    daily_states = updates.groupBy("id", "day").agg(
        *alias_aggregates(new="max(struct(batch_id, status, value))")
    )
    daily_states = with_columns(
        daily_states,
        old="""max(new) OVER (PARTITION BY id ORDER BY day
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
    )
    target_states = project(
        filter_open_records(target),
        "id",
        stored="struct(0L AS batch_id, status, value)",
    )
    # Ignore out-of-order updates: a lower batch_id requested on a later day never takes effect.
    changes = daily_states.filter("old IS NULL OR new.batch_id > old.batch_id").join(
        target_states, "id"
    )
    deltas = union_by_name(
        changes.selectExpr(
            "day", "stack(2, new, 1, coalesce(old, stored), -1) AS (state, sign)"
        ),
        project(target_states, state="stored", sign="1"),
    )
    daily_deltas = (
        project(
            deltas,
            "day",
            "sign",
            status="state.status",
            value="coalesce(state.value, 0)",
        )
        .groupBy("status", "day")
        .agg(
            *alias_aggregates(
                records="sum(sign)", value=f"sum(CAST(sign * value AS {TOTAL_TYPE}))"
            )
        )
    )
    status_window = "OVER (PARTITION BY status ORDER BY day NULLS FIRST)"
    running_totals = with_columns(
        daily_deltas,
        records=f"sum(records) {status_window}",
        total_value=f"CAST(sum(value) {status_window} AS {TOTAL_TYPE})",
        until=f"lead(day) {status_window}",
    )
    calendar = days.selectExpr("collect_set(day)").scalar()
    return (
        running_totals.filter("records > 0")
        .withColumn("calendar", calendar)
        .selectExpr(
            "explode(filter(calendar, d -> (d < day OR d >= until) IS NOT TRUE)) AS day",
            "status",
            "records",
            "total_value",
        )
    )


def _any_field_changed(*fields: str) -> str:
    return (
        "("
        + " OR ".join(f"{field} IS DISTINCT FROM old.{field}" for field in fields)
        + ")"
    )
