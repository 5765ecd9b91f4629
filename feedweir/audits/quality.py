"""Data quality audits for source feeds: rejects, silent defaults and conflicting duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.distributed.sequences import KeyedSequences, next_non_null
from feedweir.distributed.skew import apply_per_batch
from feedweir.frames import (
    with_columns,
    with_columns_no_pushdown,
    alias_aggregates,
    project,
    union_by_name,
)
from feedweir.functions.times import seconds_between, utc_day
from feedweir.operators.cleaning import (
    coerce_records,
    normalize_required_fields,
    normalize_records,
)
from feedweir.operators.strict import PASSES_STRICT_RULES
from feedweir.operators.updating import classify_updates
from feedweir.operators.validation import (
    DUPLICATE_RULE,
    IS_VALID,
    LENIENT_RULES,
    select_valid_records,
    with_accepted_row,
)
from feedweir.schema import CONTENT_FIELDS, FIELDS, ROW_KEY


def get_batch_source_days(batches: DataFrame) -> DataFrame:
    """Return the ``source_id`` and UTC request ``day`` of each logged batch."""
    return project(batches, "batch_id", "source_id", day=utc_day("requested_at"))


def summarize_reject_reasons(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Report ``rejected`` rows, ``batches_hit`` and the row ``share`` per source, day and reason."""
    rule_codes = [rule.code for rule in (*LENIENT_RULES, DUPLICATE_RULE)]

    def flag_violations(raw_df: DataFrame) -> DataFrame:
        violation_exprs = {rule.code: rule.broken for rule in LENIENT_RULES}
        return project(
            normalize_required_fields(raw_df),
            *ROW_KEY,
            "id",
            is_valid=IS_VALID,
            **violation_exprs,
        )

    def count_violations(df: DataFrame, whole_batches: bool) -> DataFrame:
        with_accepted = with_accepted_row(df, whole_batches=whole_batches)
        count_aggs = alias_aggregates(
            fetched="count(*)", **{code: f"count_if({code})" for code in rule_codes}
        )
        return (
            with_columns(with_accepted, **{DUPLICATE_RULE.code: DUPLICATE_RULE.broken})
            .groupBy("batch_id")
            .agg(*count_aggs)
        )

    reason_structs = ", ".join(
        f"struct('{code}' AS reason, sum({code}) AS rejected, count_if({code} > 0) AS batches_hit)"
        for code in rule_codes
    )
    per_day = (
        apply_per_batch(feed, count_violations, prepare=flag_violations)
        .join(get_batch_source_days(batches), "batch_id")
        .groupBy("source_id", "day")
        .agg(
            *alias_aggregates(
                fetched="sum(fetched)", tallies=f"array({reason_structs})"
            )
        )
    )
    reason_counts = per_day.selectExpr("source_id", "day", "inline(tallies)", "fetched")
    return with_columns(
        reason_counts.filter("rejected > 0"), share="rejected / fetched"
    ).drop("fetched")


def summarize_staging_failures(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """Count rows that fail staging (``unfit``) and failed batches per source and ``stage_error``.

    ``sound_rows_lost`` counts the error-free rows discarded with those batches. A batch with
    multiple error types is counted under each.
    """
    error_counts = (
        staged.filter("batch_fails").groupBy("batch_id", "stage_error").count()
    )
    valid_count_expr = (
        "sum(IF(stage_error IS NULL, count, 0)) OVER (PARTITION BY batch_id)"
    )
    return (
        with_columns(error_counts, sound=valid_count_expr)
        .filter("stage_error IS NOT NULL")
        .join(batches, "batch_id")
        .groupBy("source_id", "stage_error")
        .agg(
            *alias_aggregates(
                unfit="sum(count)",
                batches_failed="count(*)",
                sound_rows_lost="sum(sound)",
            )
        )
    )


def count_silent_defaults(
    feed: DataFrame, batches: DataFrame, target: DataFrame
) -> DataFrame:
    """Count accepted rows per source where a default was applied without reporting an error.

    ``values_at_risk`` counts default zeros that would overwrite an open record's non-zero value.
    """
    default_flags = ("value_defaulted", "status_defaulted", "time_defaulted")
    accepted = (
        select_valid_records(normalize_records(feed), *default_flags)
        .groupBy("batch_id", "id")
        .agg(
            *alias_aggregates(
                **{name: f"min_by({name}, pos)" for name in default_flags}
            )
        )
    )
    count_exprs = {
        "accepted": "count(*)",
        **{name: f"count_if({name})" for name in default_flags},
        "values_at_risk": "count_if(value_defaulted AND outcome = 'updated')",
    }
    outcomes = classify_updates(accepted, target.filter("value <> 0"))
    per_batch = outcomes.groupBy("batch_id").agg(*alias_aggregates(**count_exprs))
    total_aggs = alias_aggregates(**{name: f"sum({name})" for name in count_exprs})
    return per_batch.join(batches, "batch_id").groupBy("source_id").agg(*total_aggs)


def duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Find ids whose dropped valid duplicates differ in content from the accepted row.

    ``newer`` counts the differing duplicates with a later timestamp. A duplicate never counts as
    newer if either timestamp is missing or unparseable.
    """

    def prepare_valid_records(raw_df: DataFrame) -> DataFrame:
        return with_columns(
            select_valid_records(normalize_records(raw_df), *FIELDS), is_valid="true"
        )

    def select_duplicates(df: DataFrame, whole_batches: bool) -> DataFrame:
        return with_accepted_row(df, FIELDS, whole_batches).filter(
            DUPLICATE_RULE.broken
        )

    content_differs = " OR ".join(
        f"{field} <> accepted_{field}" for field in CONTENT_FIELDS
    )
    count_aggs = alias_aggregates(
        dropped="count(*)",
        differing=f"count_if({content_differs})",
        newer=f"count_if(({content_differs}) AND updated_at > accepted_updated_at)",
    )
    duplicates = apply_per_batch(feed, select_duplicates, prepare=prepare_valid_records)
    return (
        duplicates.groupBy("batch_id", "id", "accepted_pos")
        .agg(*count_aggs)
        .filter("differing > 0")
    )


def reject_recovery(feed: DataFrame, sequences: KeyedSequences) -> DataFrame:
    """For each id rejected from a batch, find the next batch with a valid row and the delay."""
    records = normalize_required_fields(feed).filter("id IS NOT NULL")
    # An id is lost only if all its rows in the batch are invalid, so only invalid rows need
    # deduplication.
    invalid_records = records.filter(f"NOT ({IS_VALID})").select(
        "id", "batch_id", "pos", "received_at"
    )
    valid_records = project(
        records.filter(IS_VALID), "id", "batch_id", "received_at", valid_pos="pos"
    )
    deliveries = (
        union_by_name(invalid_records.distinct(), valid_records)
        .groupBy("id", "batch_id")
        .agg(
            *alias_aggregates(
                rejected="count(pos)",
                first_received_at="min(received_at)",
                accepted_at="min_by(received_at, valid_pos)",
                is_lost="min(valid_pos) IS NULL",
            )
        )
    )
    recoveries = sequences.scan(
        deliveries,
        recovery=next_non_null("IF(is_lost, NULL, struct(batch_id, accepted_at))"),
    )
    return project(
        recoveries.filter("is_lost"),
        "batch_id",
        "id",
        "rejected",
        recovered_batch_id="recovery.batch_id",
        wait_seconds=seconds_between("first_received_at", "recovery.accepted_at"),
    )


def find_validation_mismatches(feed: DataFrame) -> DataFrame:
    """Find rows that pass only lenient or only strict validation, or both with different values."""
    lenient_results = project(
        normalize_records(feed),
        "batch_id",
        "pos",
        lenient_ok=IS_VALID,
        lenient_value="value",
        **{field: f"raw_{field}" for field in ("id", *CONTENT_FIELDS)},
    )
    combined_results = with_columns_no_pushdown(
        coerce_records(lenient_results),
        strict_ok=PASSES_STRICT_RULES,
        lenient_value="lenient_value",
        strict_value="value",
    )
    return (
        combined_results.filter(
            "lenient_ok <> strict_ok OR (strict_ok AND lenient_value <> strict_value)"
        )
        .select(
            "batch_id",
            "pos",
            "lenient_ok",
            "strict_ok",
            "lenient_value",
            "strict_value",
        )
        .distinct()
    )


def build_scorecard(
    calls: DataFrame, batch_sizes: DataFrame, update_counts: DataFrame
) -> DataFrame:
    """Roll up ``batch_sizes`` and ``update_counts`` by source and day, by source, and overall.

    Failed calls count towards ``calls`` and ``failed`` but are excluded from all other metrics.
    """
    per_call = (
        get_batch_source_days(calls)
        .join(batch_sizes, "batch_id", "left")
        .join(update_counts, "batch_id", "left")
    )
    metric_exprs = {
        "fetched": "fetched",
        "rejected": "fetched - coalesce(updated + skipped, 0)",
        "updated": "updated",
        "closed": "closed",
        "missing": "missing",
    }
    # Add a null placeholder row so the rollup emits a grand total even when there are no calls.
    padded = union_by_name(
        per_call, calls.sparkSession.sql("SELECT bigint(NULL) AS batch_id")
    )
    rollup_totals = padded.rollup("source_id", "day").agg(
        *alias_aggregates(
            level="CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'source' ELSE 'all' END",
            calls="count(batch_id)",
            failed="count_if(unfit > 0)",
            **{
                name: f"coalesce(sum(IF(unfit > 0, 0, {expr})), 0)"
                for name, expr in metric_exprs.items()
            },
        )
    )
    return project(
        rollup_totals.filter("calls > 0 OR level = 'all'"),
        "level",
        "source_id",
        "day",
        "calls",
        "failed",
        *metric_exprs,
        update_rate="try_divide(updated, fetched)",
    )
