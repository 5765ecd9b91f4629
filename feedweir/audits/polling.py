"""Endpoint polling audits: outages, unchanged payloads, payload deltas and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.distributed.sequences import (
    KeyedSequences,
    next_non_null,
    previous_non_null,
    sum_before,
)
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.functions.expressions import case_when, struct_of
from feedweir.functions.json_values import json_type
from feedweir.operators.cleaning import normalize_records
from feedweir.operators.payloads import (
    RECORD_KEYS,
    TIMED_OUT,
    explode_object_fields,
    get_response_statuses,
    unpack_responses,
)
from feedweir.operators.validation import deduplicate_by_id, select_valid_records
from feedweir.schema import CONTENT_FIELDS


def add_fetch_status(fetches: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``failure_status`` and ``succeeded`` columns. A fetch with no response counts as failed."""
    results = fetches.join(get_response_statuses(responses), "batch_id", "left")
    return with_columns(results, succeeded="elements IS NOT NULL")


def find_outages(
    fetches: DataFrame, responses: DataFrame, min_failures: int = 2
) -> DataFrame:
    """Find runs of consecutive failed fetches per source, with the next success's request time."""
    results = add_fetch_status(fetches, responses).select(
        "source_id", "batch_id", "requested_at", "failure_status", "succeeded"
    )
    # Consecutive failures share the same next successful fetch, so use it as the grouping key.
    next_success = next_non_null("IF(succeeded, struct(batch_id, requested_at), NULL)")
    outages = (
        KeyedSequences(fetches, "source_id", "batch_id")
        .scan(results, recovery=next_success)
        .filter("NOT succeeded")
        .groupBy("source_id", "recovery")
        .agg(
            *alias_aggregates(
                first_batch_id="min(batch_id)",
                last_batch_id="max(batch_id)",
                failures="count(*)",
                timeouts=f"count_if(failure_status = {TIMED_OUT})",
                started_at="min_by(requested_at, batch_id)",
                recovered_at="recovery.requested_at",
            )
        )
    )
    return outages.filter(f"failures >= {min_failures}").drop("recovery")


def build_refetch_queue(fetches: DataFrame, responses: DataFrame) -> DataFrame:
    """Return endpoints whose latest fetch failed, with the ``failures`` since their last success."""
    polls = fetches.filter("url IS NOT NULL")
    results = materialize(
        add_fetch_status(polls, responses).select(
            "url", "batch_id", "failure_status", "succeeded"
        )
    )
    last_success = results.filter("succeeded").groupBy("url")
    last_success = last_success.agg(
        *alias_aggregates(last_good_batch_id="max(batch_id)")
    )
    failing_urls = (
        join_lookup(results.filter("NOT succeeded"), last_success, "url", "left")
        .filter("last_good_batch_id IS NULL OR batch_id > last_good_batch_id")
        .groupBy("url", "last_good_batch_id")
        .agg(
            *alias_aggregates(
                batch_id="max(batch_id)",
                failure_status="max_by(failure_status, batch_id)",
                failures="count(*)",
            )
        )
    )
    return failing_urls.join(
        polls.select("batch_id", "source_id", "headers"), "batch_id"
    ).select(
        "url",
        "batch_id",
        "source_id",
        "failure_status",
        "last_good_batch_id",
        "failures",
        "headers",
    )


def unchanged_payloads(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Find successful responses whose body has the same SHA-256 as the URL's previous success."""
    polls = batches.filter("url IS NOT NULL").select("batch_id", "url")
    digests = get_response_statuses(
        responses,
        "unhex(sha2(body, 256)) AS digest",
        "bigint(octet_length(body)) AS body_bytes",
    )
    successful = digests.filter("failure_status IS NULL").select(
        "batch_id", "digest", "body_bytes"
    )
    url_sequences = KeyedSequences(polls, "url", "batch_id")
    with_previous = url_sequences.scan(
        polls.join(successful, "batch_id"),
        last_digest=previous_non_null("digest"),
        poll=sum_before("1"),
    )
    with_run_start = url_sequences.scan(
        with_previous,
        start=previous_non_null(
            "IF(digest = last_digest, NULL, struct(batch_id, poll))"
        ),
    )
    return project(
        with_run_start.filter("digest = last_digest"),
        "batch_id",
        "url",
        since_batch_id="start.batch_id",
        repeat_number="poll - start.poll",
        body_bytes="body_bytes",
    )


def payload_deltas(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ids ``added``, ``removed`` or ``changed`` since each URL's previous successful poll."""
    polls = batches.filter("url IS NOT NULL").select("batch_id", "url")
    unpacked = materialize(unpack_responses(responses.dropDuplicates(["batch_id"])))
    successful = unpacked.filter(
        "failure_status IS NULL AND coalesce(pos, 0) = 0"
    ).select("batch_id")
    adjacent_batches = KeyedSequences(polls, "url", "batch_id").scan(
        polls.join(successful, "batch_id"),
        earlier=previous_non_null("batch_id"),
        later=next_non_null("batch_id"),
    )
    valid_records = select_valid_records(normalize_records(unpacked), *CONTENT_FIELDS)
    records = deduplicate_by_id(valid_records.repartition("batch_id"))
    # Emit each record twice: as the new side of its own batch's diff and the old side of the next.
    content_struct = struct_of(CONTENT_FIELDS)
    diff_rows = join_lookup(
        records, adjacent_batches.drop("url"), "batch_id"
    ).selectExpr(
        "id",
        f"""stack(2, batch_id, earlier, {content_struct}, NULL, later, batch_id, NULL, {content_struct})
            AS (batch_id, previous_batch_id, new, old)""",
    )
    change_type_expr = case_when(
        [
            ("max(old) IS NULL", "'added'"),
            ("max(new) IS NULL", "'removed'"),
            ("max(old) <> max(new)", "'changed'"),
        ]
    )
    return (
        diff_rows.filter("batch_id IS NOT NULL AND previous_batch_id IS NOT NULL")
        .groupBy("batch_id", "id", "previous_batch_id")
        .agg(*alias_aggregates(change=change_type_expr))
        .filter("change IS NOT NULL")
    )


def detect_schema_drift(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Report each field and JSON type observed per source, and whether the pair is ``expected``.

    Fields are counted before deduplication, then divided by the batch's delivery count. This
    corrects for duplicate deliveries without shuffling the response bodies.
    """
    fields = explode_object_fields(responses)
    field_types = project(fields, "batch_id", "field", json_type=json_type("member"))
    delivery_counts = responses.groupBy("batch_id").agg(
        *alias_aggregates(deliveries="count(*)")
    )
    calls = delivery_counts.join(
        batches.select("batch_id", "source_id", "requested_at"), "batch_id"
    )
    matches_schema = " OR ".join(
        f"(field = '{key}' AND json_type = '{expected_type}')"
        for key, expected_type in RECORD_KEYS.items()
    )
    return (
        join_lookup(
            field_types.groupBy("batch_id", "field", "json_type").count(),
            calls,
            "batch_id",
        )
        .groupBy("source_id", "field", "json_type")
        .agg(
            *alias_aggregates(
                elements="sum(count DIV deliveries)",
                first_seen="min(requested_at)",
                last_seen="max(requested_at)",
                expected=f"({matches_schema})",
            )
        )
    )
