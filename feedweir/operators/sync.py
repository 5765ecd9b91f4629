"""End-to-end sync in two phases.

The *validate* phase uses only the incoming batches to determine which rows are accepted and which
batches fail. The *apply* phase merges the validated batches into the target table. Fetched, bulk
and direct batches are validated differently but applied the same way, so one run can mix them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from feedweir.distributed.joins import without_batches
from feedweir.distributed.scratch import materialize
from feedweir.distributed.skew import Transform, split_skewed_batches, unchanged
from feedweir.frames import with_columns, project, union_by_name
from feedweir.operators.cleaning import (
    normalize_optional_fields,
    normalize_required_fields,
    stage_records,
)
from feedweir.operators.payloads import FAILED, FAILED_MESSAGE, unpack_responses
from feedweir.operators.strict import get_call_failures, validate_calls
from feedweir.operators.summaries import MAX_ERRORS, build_sync_summary
from feedweir.operators.updating import (
    build_id_bitmap,
    mark_failing_batches,
    classify_updates_by_bitmap,
    update_open_records,
)
from feedweir.operators.validation import (
    LENIENT_RULES,
    check_rules,
    get_first_valid_occurrences,
    flag_duplicates,
    flag_feed,
    reject_report,
)
from feedweir.schema import FIELDS, RAW_FIELDS, ROW_KEY
from feedweir.sources.http import Transport, fetch_payloads

_UPDATE_COLUMNS = (*ROW_KEY, "id", *FIELDS)
_BATCH_STATUS_SCHEMA = {
    "failure_status": "INT",
    "failure_message": "STRING",
    "issues": "ARRAY<STRING>",
}


@dataclass(frozen=True)
class SyncResult:
    """The updated target, all rejected rows, and one summary row per batch."""

    target: DataFrame
    rejects: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class ValidatedBatches:
    """Batches that have been validated but not yet applied.

    ``updates`` holds the staged rows of the batches that pass, and ``rejects`` the rejected rows of
    all batches. ``verdicts`` holds batch-level statuses (existence, failures and blocking
    ``issues``) and may contain duplicates.
    ``whole_batches`` indicates that every batch fits in a single task.
    """

    updates: DataFrame
    rejects: DataFrame
    verdicts: DataFrame
    whole_batches: bool = True

    def __add__(self, other: ValidatedBatches) -> ValidatedBatches:
        return ValidatedBatches(
            union_by_name(self.updates, other.updates),
            union_by_name(self.rejects, other.rejects),
            union_by_name(self.verdicts, other.verdicts),
            self.whole_batches and other.whole_batches,
        )

    def noting(self, *batch_statuses: DataFrame) -> ValidatedBatches:
        """Return a copy with extra batch statuses, such as a list of batches that may be empty."""
        aligned = (
            project(_add_missing_status_columns(df), "batch_id", *_BATCH_STATUS_SCHEMA)
            for df in batch_statuses
        )
        return replace(self, verdicts=union_by_name(self.verdicts, *aligned))

    def is_empty(self) -> bool:
        """Return whether there are no batches."""
        return all(df.isEmpty() for df in (self.updates, self.rejects, self.verdicts))

    def failures(self) -> DataFrame:
        """Return the ``failure_status`` and ``failure_message`` of each failed batch."""
        return (
            self.verdicts.filter("failure_status IS NOT NULL").drop("issues").distinct()
        )

    def summary(self, target: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
        """Summarize the result of applying each batch to ``target``."""
        return self.summary_by_bitmap(build_id_bitmap(target), max_errors)

    def summary_by_bitmap(
        self, bitmap: DataFrame, max_errors: int = MAX_ERRORS
    ) -> DataFrame:
        """Compute :meth:`summary` from a stored ``build_id_bitmap`` result, without the target."""
        counts = project(
            classify_updates_by_bitmap(project(self.updates, "batch_id", "id"), bitmap),
            "batch_id",
            updated="int(outcome = 'updated')",
            skipped="int(outcome <> 'updated')",
        )
        return build_sync_summary(
            self.verdicts, self.rejects, counts, max_errors, self.whole_batches
        )

    def apply_to(self, target: DataFrame, max_errors: int = MAX_ERRORS) -> SyncResult:
        """Update the open rows of ``target``, applying batches in ``batch_id`` order."""
        updated = update_open_records(target, self.updates)
        return SyncResult(updated, self.rejects, self.summary(target, max_errors))


def screen_feed(
    feed: DataFrame, run_time: datetime, choose: Transform = unchanged
) -> ValidatedBatches:
    """Validate bulk rows leniently, rejecting invalid and duplicate rows without failing the batch.

    A batch fails only if one of its accepted rows has a staging type error. To validate a subset of
    batches, pass ``choose`` as in :func:`feedweir.distributed.skew.split_skewed_batches`.
    """
    regular, skewed, _ = split_skewed_batches(feed, choose)
    validated = _validate_whole_batches(regular.repartition("batch_id"), run_time)
    return (
        validated
        if skewed is None
        else validated + _validate_skewed_batches(skewed, run_time)
    )


def validate_responses(responses: DataFrame, run_time: datetime) -> ValidatedBatches:
    """Validate fetched responses as a feed. An invalid response fails its batch."""
    return _validate_bodies(responses.dropDuplicates(["batch_id"]), run_time)


def validate_fetches(
    fetches: DataFrame, responses: DataFrame, run_time: datetime
) -> ValidatedBatches:
    """Validate the responses to logged ``fetches``, which include their database's ``issues``.

    A fetch with issues is blocked: its response is not parsed, and it counts as an empty batch. A
    missing response fails the batch in the same way as an invalid one.
    """
    # A sort-merge join leaves rows partitioned by batch, which avoids a shuffle during validation.
    joined = project(
        fetches, "batch_id", issues="IF(size(issues) > 0, issues, NULL)"
    ).join(responses.dropDuplicates(["batch_id"]).hint("merge"), "batch_id", "left")
    empty_response = {"body": "'[]'", "http_status": "200", "error_code": "NULL"}
    blocked_overrides = {
        name: f"IF(issues IS NULL, {name}, {value})"
        for name, value in empty_response.items()
    }
    return _validate_bodies(
        with_columns(joined, **blocked_overrides), run_time, "issues"
    )


def screen_direct(
    records: DataFrame, run_time: datetime, choose: Transform = unchanged
) -> ValidatedBatches:
    """Validate caller records strictly: the first bad row fails the call and is its only reject."""
    validated = materialize(validate_calls(records, run_time, choose))
    failures = materialize(get_call_failures(validated))
    batch_statuses = project(
        failures, "batch_id", failure_status=f"{FAILED}", failure_message="message"
    )
    updates = project(validated.filter("NOT batch_fails"), *_UPDATE_COLUMNS)
    return ValidatedBatches(
        updates, failures, _add_missing_status_columns(batch_statuses)
    )


def sync_records(
    source: DataFrame,
    target: DataFrame,
    run_time: datetime,
    mode: Literal["lenient", "strict"] = "lenient",
    preflight: DataFrame | None = None,
    transport: Transport | None = None,
) -> SyncResult:
    """Sync ``source`` into ``target`` in one call.

    In lenient mode, ``source`` contains feed rows, responses (if it has a ``body`` column) or
    endpoints to fetch through ``transport`` (if it has a ``url`` column). In strict mode, it
    contains caller records. ``preflight`` lists each batch's database ``issues``, as returned by
    :func:`feedweir.catalog.contracts.add_contract_issues`. Batches with issues are neither read
    nor fetched.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError(f"mode must be 'lenient' or 'strict', not {mode!r}")
    blocked, filter_batches = [], unchanged
    if preflight is not None:
        with_issues = preflight.filter("size(issues) > 0")
        blocked = [
            with_issues.join(source.select("batch_id").distinct(), "batch_id", "semi")
        ]
        filter_batches = partial(without_batches, batches=with_issues)
    if mode == "strict":
        validated = screen_direct(source, run_time, filter_batches)
    elif "body" in source.columns:
        validated = validate_responses(filter_batches(source), run_time)
    elif "url" in source.columns:
        responses = materialize(fetch_payloads(filter_batches(source), transport))
        validated = validate_responses(responses, run_time)
    else:
        validated = screen_feed(source, run_time, filter_batches)
    return validated.noting(*blocked).apply_to(target)


def _validate_bodies(
    responses: DataFrame, run_time: datetime, *columns: str
) -> ValidatedBatches:
    """Validate response bodies. Each is a whole batch in one row, so it always fits in one task."""
    return _validate_whole_batches(unpack_responses(responses, *columns), run_time)


def _validate_whole_batches(feed: DataFrame, run_time: datetime) -> ValidatedBatches:
    """Validate in one pass. Accepted rows are staged; rejects keep raw fields and ``errors``."""
    pruned = with_columns(
        stage_records(
            normalize_optional_fields(flag_feed(feed, whole_batches=True), run_time)
        ),
        **{
            field: f"IF(size(errors) = 0, {field}, NULL)"
            for field in (*FIELDS, "stage_error")
        },
        **{field: f"IF(size(errors) = 0, NULL, {field})" for field in RAW_FIELDS},
    )
    return _materialize_and_split(mark_failing_batches(pruned, whole_batches=True))


def _validate_skewed_batches(feed: DataFrame, run_time: datetime) -> ValidatedBatches:
    """Check and materialize the rows once, then aggregate to the first valid row per batch and id.

    Only these accepted rows are staged. Both failures and duplicates are derived from them.
    """
    checked = check_rules(normalize_required_fields(feed), LENIENT_RULES)
    checked = materialize(
        project(checked, *ROW_KEY, *RAW_FIELDS, "id", "name", "errors")
    )
    first_occurrences = get_first_valid_occurrences(
        with_columns(checked, is_valid="size(errors) = 0"),
        ["name", "raw_value", "raw_status", "raw_last_modified"],
    )
    staged = stage_records(normalize_optional_fields(first_occurrences, run_time))
    accepted = project(staged, *_UPDATE_COLUMNS, "stage_error", "last_pos")
    accepted = mark_failing_batches(accepted, whole_batches=False)
    failures = project(
        accepted.filter("stage_error IS NOT NULL"),
        "batch_id",
        failure_status=f"{FAILED}",
        failure_message=f"'{FAILED_MESSAGE}'",
    )
    return ValidatedBatches(
        project(accepted.filter("NOT batch_fails"), *_UPDATE_COLUMNS),
        materialize(reject_report(flag_duplicates(checked, claims=accepted))),
        _add_missing_status_columns(failures),
        whole_batches=False,
    )


def _materialize_and_split(validated: DataFrame) -> ValidatedBatches:
    """Materialize validated rows for reuse, then split them into updates, rejects and statuses."""
    classified = project(
        _add_missing_status_columns(validated),
        *_UPDATE_COLUMNS,
        *RAW_FIELDS,
        "errors",
        "issues",
        accepted="IF(pos IS NULL, NULL, size(errors) = 0)",
        failure_status=f"IF(batch_fails, {FAILED}, failure_status)",
        failure_message=f"IF(batch_fails, '{FAILED_MESSAGE}', failure_message)",
    )
    materialized = materialize(classified)
    return ValidatedBatches(
        project(
            materialized.filter("accepted AND failure_status IS NULL"), *_UPDATE_COLUMNS
        ),
        reject_report(materialized.filter("NOT accepted")),
        project(
            materialized.filter("pos IS NULL OR failure_status IS NOT NULL"),
            "batch_id",
            *_BATCH_STATUS_SCHEMA,
        ),
    )


def _add_missing_status_columns(df: DataFrame) -> DataFrame:
    """Add any missing batch status columns as typed nulls."""
    missing = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in _BATCH_STATUS_SCHEMA.items()
        if name not in df.columns
    }
    return with_columns(df, **missing)
