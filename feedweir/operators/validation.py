"""Lenient validation: invalid rows are rejected with reasons, and the rest of the batch continues.

Within a batch, the first valid row for each id is accepted. An invalid row never reserves its id,
and every row with that id after the accepted one is a duplicate, valid or not. Redelivered rows
are counted only once, so inputs do not need to be deduplicated first.

By default, the operators handle batches of any size. Set ``whole_batches`` if every batch fits in
a single task, to use window functions instead of joins. Functions that take a raw feed select the
strategy per batch through :func:`feedweir.distributed.skew.apply_per_batch`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.distributed.skew import apply_per_batch
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.functions.expressions import (
    all_matching_cases,
    case_when,
    string_literal,
    struct_of,
)
from feedweir.functions.text import exceeds_utf16_length
from feedweir.operators.cleaning import normalize_required_fields
from feedweir.schema import MAX_NAME_LENGTH, RAW_FIELDS, ROW_KEY


class Rule(NamedTuple):
    """A field validation rule: its error code, SQL failure condition and error message."""

    code: str
    broken: str
    message: str


# Rules and their error messages, in reporting order.
FIELD_RULES = (
    Rule("invalid_id", "id IS NULL", "Invalid or missing ID"),
    Rule("name_missing", "name = ''", "Name is required"),
    Rule(
        "name_too_long",
        exceeds_utf16_length("name", MAX_NAME_LENGTH),
        f"Name exceeds maximum length ({MAX_NAME_LENGTH} characters)",
    ),
    Rule("invalid_value", "value IS NULL OR isnan(value)", "Invalid value format"),
    Rule("status_missing", "status = ''", "Status is required"),
)
DUPLICATE_RULE = Rule(
    "duplicate", "accepted_pos IS NOT NULL", "Duplicate ID found at index %d"
)
REJECT_TEMPLATE = "Record %d (ID: %s): %s"
MISSING_ID_PLACEHOLDER = "undefined"

# Lenient cleaning fills in defaults for value and status, so only these rules can fail.
LENIENT_RULES = FIELD_RULES[:3]
IS_VALID = " AND ".join(f"NOT ({rule.broken})" for rule in LENIENT_RULES)

# Rows in a skewed batch are numbered in blocks of 2^15 positions.
_BLOCK_BITS = 15


def check_rules(records: DataFrame, rules: Sequence[Rule] = FIELD_RULES) -> DataFrame:
    """Add ``errors``: the message of every rule a record violates, in rule order."""
    return with_columns(
        records,
        errors=all_matching_cases((r.broken, string_literal(r.message)) for r in rules),
    )


def select_valid_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``batch_id``, ``pos``, ``id`` and the given columns from the valid records."""
    return project(records.filter(IS_VALID), *ROW_KEY, "id", *columns)


def deduplicate_by_id(valid: DataFrame) -> DataFrame:
    """Return the accepted rows: the first ``valid`` row for each batch and id.

    This is a single aggregation, so duplicate and redelivered rows are combined map-side before the
    shuffle, however many there are.
    """
    row_struct = struct_of(
        ["pos", *(name for name in valid.columns if name not in (*ROW_KEY, "id"))]
    )
    # A downstream join would otherwise add this filter to only one branch, preventing plan reuse.
    grouped = valid.filter("batch_id IS NOT NULL").groupBy("batch_id", "id")
    return grouped.agg(*alias_aggregates(first=f"min({row_struct})")).select(
        "batch_id", "id", "first.*"
    )


def add_accepted_index(accepted: DataFrame, whole_batches: bool = False) -> DataFrame:
    """Add ``accepted_index``, which numbers each batch's accepted rows from 0 in input order."""
    if whole_batches:
        row_number = "row_number() OVER (PARTITION BY batch_id ORDER BY pos)"
        return with_columns(accepted, accepted_index=f"bigint({row_number} - 1)")
    # Positions are consecutive, so blocks are evenly sized and there are few per batch.
    blocks = materialize(
        with_columns(accepted, block=f"shiftright(pos, {_BLOCK_BITS})")
    )
    block_offsets = with_columns(
        blocks.groupBy("batch_id", "block").count(),
        count="sum(count) OVER (PARTITION BY batch_id ORDER BY block) - count",
    )
    row_number = "row_number() OVER (PARTITION BY batch_id, block ORDER BY pos)"
    numbered = with_columns(blocks, place=row_number).join(
        block_offsets, ["batch_id", "block"]
    )
    return project(numbered, *accepted.columns, accepted_index="count + place - 1")


def get_first_valid_occurrences(
    records: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each accepted row's ``pos`` and ``columns``, and the ``last_pos`` of its id.

    ``records`` must have an ``is_valid`` column marking the rows that can be accepted.
    """
    return (
        records.filter("id IS NOT NULL")
        .groupBy("batch_id", "id")
        .agg(
            *alias_aggregates(
                first=f"min({_candidate_expr(columns)})", last_pos="max(pos)"
            )
        )
        .filter("first IS NOT NULL")
        .select("batch_id", "id", "first.*", "last_pos")
    )


def with_accepted_row(
    records: DataFrame,
    columns: Sequence[str] = (),
    whole_batches: bool = False,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Add ``accepted_pos`` and ``accepted_<column>`` from the accepted row with the same id.

    Redelivered rows are dropped. ``records`` must have an ``is_valid`` column marking the rows that
    can be accepted. Include ``index`` in ``columns`` to get the :func:`add_accepted_index` value.
    The added columns are null unless the record is a duplicate, i.e. it follows the accepted row.

    For skewed batches, pass a materialized :func:`get_first_valid_occurrences` result as
    ``claims`` to reuse it. Those rows are then excluded from the output.
    """
    value_columns = [column for column in columns if column != "index"]
    source_exprs = {name: f"first.{name}" for name in ("pos", *value_columns)} | {
        "index": "accepted_index"
    }
    accepted_columns = {
        f"accepted_{c}": f"IF(pos > first.pos, {source_exprs[c]}, NULL)"
        for c in ("pos", *columns)
    }
    if whole_batches:
        return project(
            _attach_first_by_window(records, _candidate_expr(value_columns)),
            *records.columns,
            **accepted_columns,
        )
    if claims is None:
        records = materialize(records)
        joined = _attach_first_by_join(
            records, get_first_valid_occurrences(records, value_columns), columns
        )
    else:
        joined = _attach_first_by_join(records, claims, columns).filter(
            "NOT is_valid OR pos > first.pos"
        )
    return project(joined, *records.columns, **accepted_columns).distinct()


def flag_duplicates(
    checked: DataFrame, whole_batches: bool = False, claims: DataFrame | None = None
) -> DataFrame:
    """Append a message to ``errors`` for each duplicate found by :func:`with_accepted_row`."""
    message = f"format_string('{DUPLICATE_RULE.message}', accepted_index)"
    records = with_columns(checked, is_valid="size(errors) = 0")
    return with_columns(
        with_accepted_row(records, ["index"], whole_batches, claims),
        errors=f"IF({DUPLICATE_RULE.broken}, concat(errors, array({message})), errors)",
    ).drop("is_valid", "accepted_pos", "accepted_index")


def reject_report(flagged: DataFrame) -> DataFrame:
    """Return the raw fields, ``reasons`` and formatted ``message`` of each record with ``errors``.

    ``reason`` is the error code of the first entry in ``reasons``.
    """
    codes = [
        (f"errors[0] = {string_literal(rule.message)}", string_literal(rule.code))
        for rule in FIELD_RULES
    ]
    return project(
        flagged.filter("size(errors) > 0"),
        *ROW_KEY,
        *RAW_FIELDS,
        reason=case_when(codes, otherwise=string_literal(DUPLICATE_RULE.code)),
        reasons="errors",
        message=f"""format_string('{REJECT_TEMPLATE}',
            pos + 1, coalesce(raw_id, '{MISSING_ID_PLACEHOLDER}'), array_join(errors, ', '))""",
    )


def flag_feed(feed: DataFrame, whole_batches: bool = False) -> DataFrame:
    """Return each distinct feed row with its raw fields, ``id``, ``name`` and ``errors``."""
    return flag_duplicates(
        check_rules(normalize_required_fields(feed), LENIENT_RULES), whole_batches
    )


def accepted_records(feed: DataFrame) -> DataFrame:
    """Return the ``id``, ``name`` and ``accepted_index`` of each accepted feed row."""

    def deduplicate_and_index(valid: DataFrame, whole_batches: bool) -> DataFrame:
        return add_accepted_index(deduplicate_by_id(valid), whole_batches)

    return apply_per_batch(
        feed,
        deduplicate_and_index,
        prepare=lambda raw: select_valid_records(
            normalize_required_fields(raw), "name"
        ),
    )


def get_feed_rejects(feed: DataFrame) -> DataFrame:
    """Validate a feed and return its rejects, formatted by :func:`reject_report`."""
    return reject_report(apply_per_batch(feed, flag_feed))


def _candidate_expr(columns: Sequence[str]) -> str:
    return f"IF(is_valid, {struct_of(['pos', *columns])}, NULL)"


def _attach_first_by_window(records: DataFrame, candidate: str) -> DataFrame:
    """Drop redelivered rows, and add each id's ``first`` valid row and its ``accepted_index``."""
    id_window = "PARTITION BY batch_id, id ORDER BY pos"
    with_first = with_columns(
        records,
        is_copy=f"pos = lag(pos) OVER ({id_window})",
        first=f"first({candidate}, true) OVER ({id_window} ROWS UNBOUNDED PRECEDING)",
    ).filter("is_copy IS NOT TRUE")
    rank = "dense_rank() OVER (PARTITION BY batch_id ORDER BY first.pos NULLS LAST)"
    return with_columns(with_first, accepted_index=f"bigint({rank} - 1)")


def _attach_first_by_join(
    records: DataFrame, claims: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each id's ``first`` valid row. Only the few ids with duplicates are joined."""
    first_struct = struct_of(
        ["pos", *(column for column in columns if column != "index")]
    )
    accepted = project(claims, *ROW_KEY, "id", "last_pos", first=first_struct)
    if "index" in columns:
        accepted = add_accepted_index(accepted)
    duplicated_ids = materialize(
        accepted.filter("last_pos > pos").drop("pos", "last_pos")
    )
    return join_lookup(records, duplicated_ids, ["batch_id", "id"], "left")
