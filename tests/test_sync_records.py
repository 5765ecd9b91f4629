"""Tests for the DataFrame-level sync API. All invalid records are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from feedweir.operators.sync import screen_feed, sync_records
from feedweir.sources.http import Response
from tests.support import RUN_TIME, assert_results_equal, make_df, rows

BODY = json.dumps(
    [
        {"id": 1, "name": " Alpha ", "value": 10.5, "status": " new "}
        | {"lastModified": "2024-03-01"},
        {"id": 2, "name": "   ", "value": 1, "status": "new"},
        {"id": 2, "name": "\tBeta\xa0", "value": "n/a", "status": ""},
        {"id": 2, "name": "Beta again", "value": 3, "status": "new"},
        {"id": 1, "name": None, "value": 4, "status": "new"},
        {"id": 0, "name": "Zero", "value": 5, "status": "new"},
        {"name": "", "value": 6},
        {"id": None, "name": "Null id", "value": 7, "status": "new"},
        {"id": 3, "name": "Closed", "value": 8, "status": "new"},
        {"id": 99, "name": "Absent", "value": 9, "status": "new"},
        {"id": 4, "name": "No flag", "value": "1e3", "status": "new"},
        {"id": -7, "name": "Negative", "value": 11, "status": "new"},
    ]
)
OPEN_FLAGS = {1: True, 2: True, 3: False, 4: None, 5: True}


@pytest.fixture
def target(spark):
    return make_df(
        spark,
        "target_records",
        [{"id": n, "is_open": flag} for n, flag in OPEN_FLAGS.items()],
    )


def test_syncs_single_response_end_to_end(spark, target):
    result = sync_records(
        make_df(spark, "responses", [(9, BODY, None, 200)]), target, RUN_TIME
    )
    expected_errors = [
        "Record 2 (ID: 2): Name is required",
        "Record 4 (ID: 2): Duplicate ID found at index 1",
        "Record 5 (ID: 1): Name is required, Duplicate ID found at index 0",
        "Record 6 (ID: 0): Invalid or missing ID",
        "Record 7 (ID: undefined): Invalid or missing ID, Name is required",
        "Record 8 (ID: null): Invalid or missing ID",
        "Record 12 (ID: -7): Invalid or missing ID",
    ]
    assert rows(result.summary) == [(9, 12, 2, 10, expected_errors, None, None)]
    assert [
        message for _, message in rows(result.rejects, "pos", "message")
    ] == expected_errors
    assert rows(result.target) == [
        (1, "Alpha", Decimal("10.50"), "new", datetime(2024, 3, 1), True, 9),
        (2, "Beta", Decimal("0.00"), "Unknown", RUN_TIME, True, 9),
        *((n, None, None, None, None, OPEN_FLAGS[n], None) for n in (3, 4, 5)),
    ]


def test_fetches_only_endpoints_without_preflight_issues(spark, target, tmp_path):
    def fake_transport(request):
        with (tmp_path / request.url).open("a") as log:
            log.write("requested")
        return Response(200, "OK", '[{"id":1,"name":"Fetched"}]')

    endpoints_df = make_df(
        spark, "batch_id BIGINT, url STRING", [(1, "sound"), (2, "blocked")]
    )
    issues_df = make_df(
        spark, "batch_id BIGINT, issues ARRAY<STRING>", [(1, []), (2, ["No type"])]
    )
    result = sync_records(
        endpoints_df, target, RUN_TIME, preflight=issues_df, transport=fake_transport
    )
    assert rows(result.summary) == [
        (1, 1, 1, 0, [], None, None),
        (2, 0, 0, 0, ["No type"], None, None),
    ]
    assert rows(result.target.filter("id = 1"), "name") == [("Fetched",)]
    assert {log.name: log.read_text() for log in tmp_path.iterdir()} == {
        "sound": "requested"
    }


def test_staging_violation_fails_batch_only_for_accepted_rows(spark, target):
    feed = [
        (1, 0, "1", "Fits", "99999999.99", "s" * 50),
        (1, 1, "1", "Rejected", "Infinity", "s" * 51, "nope"),
        (2, 0, "1", "Too large", "99999999.995"),
        (3, 0, "1", "Too long", "1", "s" * 51),
        (4, 0, "1", "Sound"),
        (4, 1, "77", "Unreadable", "1", "s", "nope"),
    ]
    result = sync_records(make_df(spark, "feed", feed), target, RUN_TIME)
    statuses = rows(result.summary, "batch_id", "fetched", "failure_status")
    assert statuses == [(1, 2, None), (2, None, 500), (3, None, 500), (4, None, 500)]
    assert rows(result.target.filter("id = 1"), "name") == [("Fits",)]


def test_strict_mode_fails_batch_on_first_error_without_applying_updates(
    spark, target, either_path
):
    valid_row = ("1", "Name", "1", "new")
    batches = {
        1: [("0x2", " Kept ", "12abc", "new"), ("3.9", "Closed", "", "new")],
        2: [valid_row, (None, "", "x", "")],
        3: [(" -4", "Name", "1", "new")],
        4: [("1", " ", "x", "")],
        5: [("1", "Name", " ", "")],
        6: [valid_row, valid_row, valid_row, ("01", "Name", "1", " ")],
        7: [("2", "Name", "1e9", "new"), valid_row, valid_row, valid_row],
        8: [valid_row, ("2", "n" * 256, "1", "new")],
    }
    records = [
        (batch_id, pos, *row)
        for batch_id, batch in batches.items()
        for pos, row in enumerate(batch)
    ]
    result = sync_records(
        make_df(spark, "direct_records", records * 6), target, RUN_TIME, "strict"
    )
    error_prefix = "Failed to update records: Invalid data in record"
    assert rows(
        result.summary, "batch_id", "updated", "skipped", "failure_message"
    ) == [
        (1, 1, 1, None),
        (2, None, None, f"{error_prefix} 2: Invalid ID: undefined"),
        (3, None, None, f"{error_prefix} 1: Invalid ID:  -4"),
        (4, None, None, f"{error_prefix} 1: Empty name for record ID: 1"),
        (5, None, None, f"{error_prefix} 1: Invalid value for record ID: 1"),
        (6, None, None, f"{error_prefix} 4: Empty status for record ID: 1"),
        (7, None, None, f"{error_prefix} 3: Duplicate ID: 1"),
        (8, None, None, "Failed to update records"),
    ]
    updated_df = result.target.filter("last_batch_id IS NOT NULL")
    assert rows(updated_df) == [(2, "Kept", Decimal(12), "new", RUN_TIME, True, 1)]


def test_strict_mode_accepts_typed_columns_but_ignores_string_timestamps(spark, target):
    schema = "batch_id LONG, pos LONG, id INT, name STRING, value DOUBLE, status STRING"
    records_df = make_df(
        spark, f"{schema}, updated_at STRING", [(1, 0, 1, "A", 2.5, "s", "2024-03-01")]
    )
    updated_df = sync_records(records_df, target, RUN_TIME, "strict").target.filter(
        "id = 1"
    )
    assert rows(updated_df, "value", "updated_at") == [(Decimal("2.5"), RUN_TIME)]


def test_unknown_mode_raises_value_error(spark, target):
    with pytest.raises(ValueError, match="mode"):
        sync_records(make_df(spark, "feed", []), target, RUN_TIME, "careless")


def test_summary_counts_all_rejects_but_lists_first_thousand_errors(spark, target):
    screened = screen_feed(
        make_df(spark, "feed", [(1, pos) for pos in range(1200)]), RUN_TIME
    )
    [(skipped, errors)] = rows(screened.summary(target), "skipped", "errors")
    assert (skipped, screened.rejects.count()) == (1200, 1200)
    assert [int(error.split()[1]) for error in errors] == list(range(1, 1001))


def test_sync_is_idempotent(spark, target):
    feed_df = make_df(
        spark,
        "feed",
        [(2, 0, "1", "Later"), (1, 0, "1", "Earlier"), (1, 1, "3", "Shut")],
    )
    synced_df = sync_records(feed_df, target, RUN_TIME).target
    assert rows(synced_df.filter("id = 1"), "name") == [("Later",)]
    assert_results_equal(
        sync_records(feed_df.repartition(3), synced_df, RUN_TIME).target, synced_df
    )


def reference_sync_batch(batch: list[tuple[int, int, str]]) -> tuple[int, list[str]]:
    """Return the expected update count and error messages for a batch of ``(pos, id, name)``."""
    index_by_id: dict[int, int] = {}
    errors = []
    for pos, record_id, name in sorted(batch):
        violations = {
            "Invalid or missing ID": record_id < 1,
            "Name is required": not name,
            f"Duplicate ID found at index {index_by_id.get(record_id)}": record_id
            in index_by_id,
        }
        if reasons := ", ".join(
            message for message in violations if violations[message]
        ):
            errors.append(f"Record {pos + 1} (ID: {record_id}): {reasons}")
        else:
            index_by_id[record_id] = len(index_by_id)
    return sum(OPEN_FLAGS.get(record_id) is True for record_id in index_by_id), errors


ROW_STRATEGY = st.tuples(
    st.integers(0, 200_000), st.integers(-1, 9), st.sampled_from(["a", "b", ""])
)
BATCH_STRATEGY = st.lists(
    ROW_STRATEGY, min_size=4, max_size=30, unique_by=lambda row: row[0]
)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(batches=st.lists(BATCH_STRATEGY, min_size=8, max_size=8))
def test_summaries_match_reference_implementation(spark, target, either_path, batches):
    feed = [
        (n, pos, str(key), name)
        for n, batch in enumerate(batches)
        for pos, key, name in batch
    ]
    summary_df = screen_feed(
        make_df(spark, "feed", feed + feed[::3]), RUN_TIME
    ).summary(target)
    assert rows(summary_df, "batch_id", "fetched", "updated", "errors") == [
        (n, len(batch), *reference_sync_batch(batch)) for n, batch in enumerate(batches)
    ]
