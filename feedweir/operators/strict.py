"""Strict validation: one invalid row fails the whole call, and only the first error is reported."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from feedweir.distributed.skew import Transform, apply_per_batch, unchanged
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.functions.expressions import case_when, string_literal, struct_of
from feedweir.operators.cleaning import coerce_records, stage_records
from feedweir.operators.updating import mark_failing_batches
from feedweir.operators.validation import MISSING_ID_PLACEHOLDER, Rule
from feedweir.schema import ROW_KEY

# Rules in evaluation order, and the error messages for failed calls. Messages include the id.
STRICT_RULES = (
    Rule("invalid_id", "id IS NULL", "Invalid ID: %s"),
    Rule("name_missing", "name = ''", "Empty name for record ID: %s"),
    Rule("invalid_value", "value IS NULL", "Invalid value for record ID: %s"),
    Rule("status_missing", "status = ''", "Empty status for record ID: %s"),
)
DUPLICATE_ID_RULE = Rule("duplicate", "occurrence = 2", "Duplicate ID: %s")
CALL_FAILED_MESSAGE = "Failed to update records"
VIOLATION_TEMPLATE = f"{CALL_FAILED_MESSAGE}: Invalid data in record %d: %s"

PASSES_STRICT_RULES = " AND ".join(f"NOT ({rule.broken})" for rule in STRICT_RULES)
HAS_FATAL_ERROR = "violation IS NOT NULL OR stage_error IS NOT NULL"

_RAW_FIELDS = ("raw_id", "raw_name", "raw_value", "raw_status")

# Field rule violations anywhere in a call take precedence, followed by duplicate ids and then
# staging type errors.
_ERROR_PRECEDENCE = (
    f"IF(reason IS NULL, 3, IF(reason = '{DUPLICATE_ID_RULE.code}', 2, 1))"
)
_VIOLATION_MESSAGE = f"format_string('{VIOLATION_TEMPLATE}', pos + 1, violation)"


def check_strict_rules(records: DataFrame) -> DataFrame:
    """Add the ``reason`` code and ``violation`` message of each coerced row's first failed rule.

    Both are null for a valid row.
    """
    display_id = f"coalesce(string(id), raw_id, '{MISSING_ID_PLACEHOLDER}')"
    return with_columns(
        records,
        reason=case_when(
            (rule.broken, string_literal(rule.code)) for rule in STRICT_RULES
        ),
        violation=case_when(
            (rule.broken, f"format_string('{rule.message}', {display_id})")
            for rule in STRICT_RULES
        ),
    )


def flag_duplicate_ids(checked: DataFrame) -> DataFrame:
    """Set ``violation`` on each id's second valid row. ``checked`` must have no redelivered rows.

    Only the first two rows per call, id and ``reason`` are kept, since later ones cannot be the
    call's first error. This limit also applies before the shuffle. A valid call keeps all its rows.
    """
    occurrence = "row_number() OVER (PARTITION BY batch_id, id, reason ORDER BY pos)"
    is_duplicate = f"reason IS NULL AND {DUPLICATE_ID_RULE.broken}"
    return with_columns(
        with_columns(checked, occurrence=occurrence).filter("occurrence <= 2"),
        reason=f"IF({is_duplicate}, '{DUPLICATE_ID_RULE.code}', reason)",
        violation=f"IF({is_duplicate}, format_string('{DUPLICATE_ID_RULE.message}', id), violation)",
    ).drop("occurrence")


def validate_calls(
    records: DataFrame, run_time: datetime, choose: Transform = unchanged
) -> DataFrame:
    """Deduplicate, validate and stage caller records, adding error columns and ``batch_fails``."""

    def validate_batches(rows: DataFrame, whole_batches: bool) -> DataFrame:
        flagged = flag_duplicate_ids(
            check_strict_rules(coerce_records(rows.distinct(), run_time))
        )
        return mark_failing_batches(
            stage_records(flagged), whole_batches, HAS_FATAL_ERROR
        )

    return apply_per_batch(records, validate_batches, choose=choose)


def get_call_failures(validated: DataFrame) -> DataFrame:
    """Return the row that caused each call failure, using the reject table schema."""
    return project(
        _get_first_errors(
            validated.filter(HAS_FATAL_ERROR), *_RAW_FIELDS, "reason", "stage_error"
        ),
        *ROW_KEY,
        *_RAW_FIELDS,
        reason="coalesce(reason, 'unfit')",
        reasons="array(coalesce(violation, 'Does not fit the staging type: ' || stage_error))",
        message=f"IF(violation IS NULL, '{CALL_FAILED_MESSAGE}', {_VIOLATION_MESSAGE})",
    )


def first_violation(records: DataFrame) -> DataFrame:
    """Return ``pos`` and ``failure_message`` for each call with a failed rule or duplicate id."""

    def check_fields(raw: DataFrame) -> DataFrame:
        return project(
            check_strict_rules(coerce_records(raw)),
            *ROW_KEY,
            "id",
            "reason",
            "violation",
        )

    flagged = apply_per_batch(
        records,
        lambda rows, _: flag_duplicate_ids(rows.distinct()),
        prepare=check_fields,
    )
    first_errors = _get_first_errors(flagged.filter("violation IS NOT NULL"))
    return project(first_errors, *ROW_KEY, failure_message=_VIOLATION_MESSAGE)


def _get_first_errors(errors: DataFrame, *columns: str) -> DataFrame:
    error_struct = struct_of(["precedence", "pos", "violation", *columns])
    grouped = with_columns(errors, precedence=_ERROR_PRECEDENCE).groupBy("batch_id")
    return grouped.agg(*alias_aggregates(first=f"min({error_struct})")).select(
        "batch_id", "first.*"
    )
