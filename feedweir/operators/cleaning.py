"""Parse raw text fields into typed records and conform them to the five staging column types.

There are two parsing modes. Lenient parsing, for upstream feeds, fills in defaults. Strict parsing,
for caller-supplied records, reads numeric prefixes and defaults only the timestamp and an empty
value. Both preserve each raw field as ``raw_<field>`` and pass other columns through.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from feedweir.frames import with_columns, with_columns_no_pushdown, project
from feedweir.functions.expressions import case_when
from feedweir.functions.numbers import (
    parse_leading_id,
    parse_leading_number,
    parse_strict_id,
    parse_strict_number,
)
from feedweir.functions.text import exceeds_utf16_length, trim_whitespace
from feedweir.functions.times import (
    truncate_to_millis,
    timestamp_literal,
    parse_iso_timestamp,
)
from feedweir.schema import (
    CONTENT_FIELDS,
    MAX_NAME_LENGTH,
    MAX_STATUS_LENGTH,
    VALUE_TYPE,
)

DEFAULT_STATUS = "Unknown"


def normalize_records(
    feed_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Parse feed rows leniently into ``id``, ``name``, ``value``, ``status`` and ``updated_at``.

    Strings are trimmed. A non-numeric value defaults to 0, a blank status to ``Unknown`` and a
    missing timestamp to ``run_time``, as flagged by ``value_defaulted``, ``status_defaulted`` and
    ``time_defaulted``. Invalid ids and unparseable timestamps become null, as do missing timestamps
    when no ``run_time`` is given.
    """
    return normalize_optional_fields(normalize_required_fields(feed_df), run_time)


def normalize_required_fields(feed_df: DataFrame) -> DataFrame:
    """Normalize ``id`` and ``name`` for validation. First step of :func:`normalize_records`."""
    trimmed_df = with_columns(
        _preserve_raw_fields(feed_df, "id", *CONTENT_FIELDS, "last_modified"),
        id=trim_whitespace("raw_id"),
    )
    return with_columns_no_pushdown(
        trimmed_df, id=parse_strict_id("id"), name=trim_whitespace("raw_name")
    )


def normalize_optional_fields(
    records_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Normalize the fields that have defaults. Second step of :func:`normalize_records`."""
    trimmed_df = with_columns(
        records_df,
        value=trim_whitespace("raw_value"),
        status=trim_whitespace("raw_status"),
    )
    parsed_df = with_columns(
        trimmed_df,
        value=parse_strict_number("value"),
        time_defaulted="coalesce(raw_last_modified, '') = ''",
    )
    return with_columns(
        parsed_df,
        # Adding zero normalizes -0.0 to 0.0.
        value="coalesce(value, 0D) + 0D",
        status=f"IF(status = '', '{DEFAULT_STATUS}', status)",
        updated_at=f"IF(time_defaulted, {_run_time_literal(run_time)}, {parse_iso_timestamp('raw_last_modified')})",
        value_defaulted="value IS NULL",
        status_defaulted="status = ''",
    )


def select_rows_with_valid_id(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Select the parsed ``id`` and the given columns from feed rows that have a valid id."""
    trimmed_df = project(feed_df, *columns, id=trim_whitespace("id"))
    return with_columns_no_pushdown(trimmed_df, id=parse_strict_id("id")).filter(
        "id IS NOT NULL"
    )


def coerce_records(
    records_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Coerce caller-supplied records using strict parsing.

    ``id`` and ``value`` are parsed from their numeric prefix, or are null if there is none; only a
    null or empty value defaults to 0. A blank status stays blank. ``updated_at`` is kept only if it
    is a non-null value of timestamp type, and defaults to ``run_time`` otherwise.
    """
    is_timestamp = dict(records_df.dtypes).get("updated_at") == "timestamp"
    updated_at_expr = (
        truncate_to_millis("updated_at") if is_timestamp else "timestamp(NULL)"
    )
    fields = ("id", *CONTENT_FIELDS)
    trimmed_df = with_columns(
        _preserve_raw_fields(records_df, *fields),
        **{f: trim_whitespace(f"raw_{f}") for f in fields},
    )
    return with_columns(
        with_columns_no_pushdown(trimmed_df, id=parse_leading_id("id")),
        value=f"IF(coalesce(raw_value, '') = '', 0D, {parse_leading_number('value')})",
        updated_at=f"coalesce({updated_at_expr}, {_run_time_literal(run_time)})",
    )


def stage_records(records_df: DataFrame) -> DataFrame:
    """Cast ``value`` to the staging type and add ``stage_error``, naming the first invalid field.

    Rounding is half away from zero on the value's shortest decimal representation. Nothing is
    truncated: a value that overflows becomes null and an overlong string is left unchanged.
    """
    rounded_df = with_columns_no_pushdown(
        records_df,
        value=f"try_cast(value AS {VALUE_TYPE})",
        status="status",
        updated_at="updated_at",
    )
    error_cases = [
        ("value IS NULL", "'value'"),
        (exceeds_utf16_length("status", MAX_STATUS_LENGTH), "'status'"),
        ("updated_at IS NULL", "'updated_at'"),
        (exceeds_utf16_length("name", MAX_NAME_LENGTH), "'name'"),
        ("id IS NULL", "'id'"),
    ]
    return with_columns(rounded_df, stage_error=case_when(error_cases))


def _preserve_raw_fields(df: DataFrame, *fields: str) -> DataFrame:
    passthrough_cols = (f"`{name}`" for name in df.columns if name not in fields)
    return project(
        df,
        *passthrough_cols,
        **{f"raw_{field}": f"string({field})" for field in fields},
    )


def _run_time_literal(run_time: datetime | None) -> str:
    return timestamp_literal(run_time) if run_time else "NULL"
