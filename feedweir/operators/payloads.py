"""Classify fetched responses and extract records from the valid ones."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from feedweir.frames import with_columns, with_columns_no_pushdown, project
from feedweir.functions.expressions import case_when
from feedweir.functions.json_values import (
    amount_text,
    array_elements,
    field_text,
    is_text_or_null,
    parse_json_body,
    parse_shallow_value,
    time_text,
)
from feedweir.functions.unbounded_json import parse_shallow_elements
from feedweir.sources.http import TIMEOUT_CODE

# Status code and message for each type of fetch failure.
TIMED_OUT = 408
TIMED_OUT_MESSAGE = "API request timeout"
UPSTREAM_ERROR = 502
UPSTREAM_ERROR_MESSAGE = "External API error: %d - %s"
FAILED = 500
FAILED_MESSAGE = "Failed to fetch and update records"

# The keys of a fetched record and their expected JSON types.
RECORD_KEYS = {
    "id": "number",
    "name": "string",
    "value": "number",
    "status": "string",
    "lastModified": "string",
}

IS_DELIVERED = "coalesce(error_code IS NULL AND http_status BETWEEN 200 AND 299, false)"

_RECORD_DDL = f"STRUCT<{', '.join(f'{key}: VARIANT' for key in RECORD_KEYS)}>"

# Keys whose array or object values are preserved as JSON strings.
_STRINGIFIED_KEYS = ("id", "value", "lastModified")


def parse_bodies(
    responses: DataFrame, stringified_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``document``: the parsed body of a successful response with valid JSON, otherwise null.

    Valid arrays that exceed the limits of Spark's parser are parsed into ``reread`` instead; see
    :func:`feedweir.functions.unbounded_json.parse_shallow_elements`. This Python fallback only
    receives bodies that Spark failed to parse and that start with ``[`` and end with ``]``.

    For duplicate keys, the last value is used. Spark only supports this through a session config,
    which this function sets.
    """

    @arrow_udf("ARRAY<MAP<STRING, STRING>>")
    def parse_in_python(bodies: pa.Array) -> pa.Array:
        parsed = [
            body and parse_shallow_elements(body, stringified_keys)
            for body in bodies.to_pylist()
        ]
        return pa.array(parsed, pa.list_(pa.map_(pa.string(), pa.string())))

    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    documents = with_columns_no_pushdown(
        responses, document=f"IF({IS_DELIVERED}, {parse_json_body('body')}, NULL)"
    )
    trimmed_body = r"btrim(body, ' \t\n\r')"
    needs_fallback = f"document IS NULL AND startswith({trimmed_body}, '[') AND endswith({trimmed_body}, ']')"
    fallback_body = expr(f"IF({IS_DELIVERED} AND {needs_fallback}, body, NULL)")
    return documents.withColumn("reread", parse_in_python(fallback_body))


def explode_object_fields(responses: DataFrame) -> DataFrame:
    """Return ``batch_id``, ``field`` and variant ``member`` for each element's top-level keys."""
    as_variants = (
        f"transform_values(members, (key, shown) -> {parse_shallow_value('shown')})"
    )
    fallback_objects = f"transform(reread, members -> {as_variants})"
    objects = f"coalesce({array_elements('document', 'MAP<STRING, VARIANT>')}, {fallback_objects})"
    return (
        parse_bodies(responses)
        .selectExpr("batch_id", f"explode({objects}) AS members")
        .selectExpr("batch_id", "explode(members) AS (field, member)")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``failure_status`` and ``failure_message``, or the ``elements`` count if valid.

    Timeouts take precedence, followed by upstream errors. A body is invalid if it is not an array,
    has a null element, or has a name or status that is neither a string nor null. Rows are
    classified independently, so redelivered responses are not deduplicated.
    """
    fields = ", ".join(
        f"{parse_shallow_value(f'members[{key!r}]')} AS {key}" for key in RECORD_KEYS
    )
    fallback_items = (
        f"transform(reread, members -> IF(members IS NULL, NULL, struct({fields})))"
    )
    documents = with_columns_no_pushdown(
        parse_bodies(responses, _STRINGIFIED_KEYS),
        items=f"coalesce({array_elements('document', _RECORD_DDL)}, {fallback_items})",
    )
    has_valid_text_fields = (
        f"{is_text_or_null('item.name')} AND {is_text_or_null('item.status')}"
    )
    # Any non-object element yields a null item, so only rescan for JSON nulls when one is present.
    has_null = f"""exists(items, item -> item IS NULL)
        AND (reread IS NOT NULL OR exists({array_elements("document")}, e -> is_variant_null(e)))"""
    status = case_when(
        [
            (f"error_code = '{TIMEOUT_CODE}'", f"{TIMED_OUT}"),
            (
                "http_status <> 0 AND http_status NOT BETWEEN 200 AND 299",
                f"{UPSTREAM_ERROR}",
            ),
            (
                f"items IS NULL OR NOT forall(items, item -> {has_valid_text_fields}) OR {has_null}",
                f"{FAILED}",
            ),
        ]
    )
    return with_columns(
        with_columns_no_pushdown(documents, failure_status=status).drop(
            "document", "reread"
        ),
        failure_message=f"""CASE failure_status
            WHEN {TIMED_OUT} THEN '{TIMED_OUT_MESSAGE}'
            WHEN {UPSTREAM_ERROR}
                THEN format_string('{UPSTREAM_ERROR_MESSAGE}', http_status, nvl(status_text, ''))
            WHEN {FAILED} THEN '{FAILED_MESSAGE}'
        END""",
        elements="IF(failure_status IS NULL, bigint(size(items)), NULL)",
    )


def get_response_statuses(responses: DataFrame, *columns: str) -> DataFrame:
    """Return each batch's status and the given expressions without shuffling response bodies."""
    status_columns = ("batch_id", "failure_status", "failure_message", "elements")
    return (
        classify_responses(responses).selectExpr(*status_columns, *columns).distinct()
    )


def unpack_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Extract feed rows and failures in a single pass, keeping each response's ``columns``.

    Each element of a valid response yields a row of string fields with its ``pos``. A failed or
    empty response yields a single row with a null ``pos``, so its batch stays in the output.
    """
    batch_columns = ("batch_id", "failure_status", "failure_message", *columns)
    elements = classify_responses(responses).selectExpr(
        *batch_columns,
        "posexplode_outer(IF(failure_status IS NULL, items, NULL)) AS (pos, item)",
    )
    return project(
        with_columns(elements, **{key: f"string(item.{key})" for key in RECORD_KEYS}),
        *batch_columns,
        pos="bigint(pos)",
        id=f"IF(is_variant_null(item.id), 'null', {field_text('item.id', 'id')})",
        name="name",
        value=amount_text("item.value", "value"),
        status="status",
        last_modified=time_text("item.lastModified", "lastModified"),
    )


def explode_payloads(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and explode the valid ones into feed rows, partitioned by batch."""
    unpacked = unpack_responses(responses.dropDuplicates(["batch_id"]))
    return unpacked.filter("pos IS NOT NULL").drop("failure_status", "failure_message")
