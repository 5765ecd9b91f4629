"""Feed and endpoint report tests, with hand-computed results for ties, nulls and late rows."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from feedweir.cli import JOBS
from tests.support import rows, write_tables

DAY = date(2024, 12, 1)


def at_second(seconds: float) -> datetime:
    return datetime(2024, 12, 1) + timedelta(seconds=seconds)


def make_fetch_tables(*bodies: str | None, url: str = "u") -> dict[str, list]:
    """Build tables for fetches of one URL, numbered from 1, with each response delivered twice."""
    numbered_bodies = list(enumerate(bodies, 1))
    return {
        "batches": [
            (n, "fetch", 1, at_second(n), None, url) for n, _ in numbered_bodies
        ],
        "responses": [
            (n, body, None, 200, "OK", at_second(n)) for n, body in numbered_bodies
        ]
        * 2,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: rows(
        JOBS[job_name](spark, write_tables(tmp_path, **tables))
    )


def test_reports_rows_where_lenient_and_strict_modes_disagree(run):
    fields = [
        ("1", "12abc", "s"),
        ("1", "0x10", "s"),
        ("1", "3", " "),
        ("5.5", "3", "s"),
    ]
    fields += [("1", "$5", "s"), ("1", "-0", "s"), ("x", "12abc", "s")]
    feed = [
        (1, pos, key, "n", value, status)
        for pos, (key, value, status) in enumerate(fields)
    ]
    assert run("lenient_strict_disagreements", feed=feed * 2) == [
        (1, 0, True, True, 0, 12),
        (1, 1, True, True, 16, 0),
        (1, 2, True, False, 3, 3),
        (1, 3, False, True, 3, 3),
        (1, 4, True, False, 0, None),
    ]


def test_rejected_row_is_counted_once_per_reason(run):
    feed = [
        (1, 0, "7", ""),
        (1, 1, "7", "n"),
        (1, 2, "7", ""),
        (2, 0, "x", ""),
        (3, 0, "x", "n"),
    ]
    batches = [(1, "feed", 5, at_second(0)), (2, "feed", 5, at_second(86_399))]
    assert run("reject_reasons_by_source", feed=feed * 2, batches=batches) == [
        (5, DAY, "duplicate", 1, 1, 1 / 4),
        (5, DAY, "invalid_id", 1, 1, 1 / 4),
        (5, DAY, "name_missing", 3, 2, 3 / 4),
    ]


def test_silent_defaults_exclude_explicit_zeros_and_unparseable_timestamps(run):
    feed = [
        (1, 0, "1", "n", "n/a", " ", ""),
        (1, 1, "2", "n", None, "Unknown", "never"),
        (1, 2, "3", "n", " ", "s", None),
        (1, 3, "4", "n", "-0", "s", "2024-12-01"),
        (1, 4, "4", "n", "duplicate", "", ""),
    ]
    state_by_id = {1: (5, True), 2: (0, True), 3: (5, False), 4: (5, True)}
    target = [
        {"id": n, "value": value, "is_open": flag}
        for n, (value, flag) in state_by_id.items()
    ]
    tables = {
        "feed": feed,
        "target_records": target,
        "batches": [(1, "feed", 9, at_second(0))],
    }
    assert run("silent_defaults_by_source", **tables) == [(9, 4, 3, 1, 2, 1)]


def test_duplicate_counts_as_newer_only_if_conflicting_and_both_timestamps_are_valid(
    run,
):
    records = [("", "2024-12-09"), ("Ann", "2024-12-02"), (" Ann ", "2024-12-09")]
    records += [("ann", "2024-12-02"), ("Bo", ""), ("Bo", "2024-12-03")]
    feed = [
        (1, pos, "7", name, "1", "s", timestamp)
        for pos, (name, timestamp) in enumerate(records)
    ]
    feed += [(1, 8, "8", "Same"), (1, 9, "8", "Same")]
    assert run("duplicate_conflicts", feed=feed * 2) == [(1, 7, 1, 4, 3, 1)]


def test_recovery_can_arrive_before_rejected_row(run):
    records = [
        (1, 0, "7", "", 9),
        (1, 1, "7", "", 5),
        (2, 0, "7", "", 1),
        (3, 0, "7", "n", 2.5),
    ]
    records += [
        (4, 0, "7", "n", 0),
        (4, 1, "8", "", 0),
        (3, 1, "8", "n", 0),
        (3, 2, "8", "", 0),
    ]
    feed = [(*row, None, None, None, at_second(seconds)) for *row, seconds in records]
    assert run("reject_recovery", feed=feed * 2) == [
        (1, 7, 2, 3, -2.5),
        (2, 7, 1, 3, 1.5),
        (4, 8, 1, None, None),
    ]


def test_gaps_may_start_at_zero_and_ignore_negative_positions(run):
    positions_by_batch = {1: [-3, 2, 3, 3, 63, 200], 2: [0, 1], 3: [-1]}
    feed = [
        (batch_id, pos)
        for batch_id, positions in positions_by_batch.items()
        for pos in positions
    ]
    assert run("feed_position_gaps", feed=feed) == [
        (1, 0, 1, 2),
        (1, 4, 62, 59),
        (1, 64, 199, 136),
    ]


def test_landing_reconciliation_reports_first_matching_finding(run):
    batch_kinds = {2: "fetch", 3: "Feed", 4: "feed", 5: "direct", 6: "fetch"}
    assert run(
        "landing_reconciliation",
        batches=list(batch_kinds.items()),
        feed=[(1, 0), (1, 0), (3, 0), (4, 0), (4, 0), (4, 1)],
        direct_records=[(5, 0), (6, 0)],
        responses=[(6,), (6,)],
    ) == [
        (1, None, 2, 1, "unlogged"),
        (2, "fetch", 0, 0, "nothing_landed"),
        (3, "Feed", 1, 0, "wrong_table"),
        (4, "feed", 3, 1, "redelivered"),
        (5, "direct", 1, 0, "ok"),
        (6, "fetch", 3, 1, "wrong_table"),
    ]


def test_lists_all_rule_violations_in_order(run):
    records = [
        (1, 0, "x", " ", "$5", ""),
        (1, 1, "3.5", "n" * 256, "-Infinity", "s" * 99),
    ]
    records += [(1, 2, "3", "n", None, "s")]
    first_errors = ["Invalid or missing ID", "Name is required", "Invalid value format"]
    assert run("check_rules", direct_records=records * 2) == [
        (1, 0, [*first_errors, "Status is required"]),
        (1, 1, ["Name exceeds maximum length (255 characters)"]),
        (1, 2, []),
    ]


def test_hot_ids_count_redeliveries_and_compare_as_integers(run):
    feed = [(1, pos, str(pos + 10)) for pos in range(1_996)] + [
        (2, 0, "007"),
        (2, 1, " 7"),
    ] * 2
    assert run("approx_hot_ids", feed=feed + [(3, 0, "x")] * 500) == [(7, 4)]


def test_outage_requires_at_least_two_consecutive_failures(run):
    success = ("[]", None, 200)
    timeout = (None, "ECONNABORTED", None)
    malformed = ("{}", None, 200)
    responses = {
        1: timeout,
        2: success,
        3: timeout,
        5: malformed,
        6: success,
        7: timeout,
        8: timeout,
    }
    assert run(
        "source_outages",
        batches=[(n, "fetch", 4, at_second(100 - n)) for n in range(1, 9)],
        responses=[(n, *response) for n, response in responses.items()] * 2,
    ) == [
        (4, 3, 5, 3, 1, at_second(97), at_second(94)),
        (4, 7, 8, 2, 2, at_second(93), None),
    ]


def test_unchanged_payload_streak_ignores_failures_but_resets_on_whitespace_change(run):
    tables = make_fetch_tables(
        '["é"]', '["é"]', None, '["é"]', '[ "é"]', '["é"]', "[]", "[]"
    )
    assert run("unchanged_payloads", **tables) == [
        (2, "u", 1, 1, 6),
        (4, "u", 1, 2, 6),
        (8, "u", 7, 1, 2),
    ]


def test_payload_deltas_ignore_timestamps_positions_and_failed_polls(run):
    def make_body(*records: tuple) -> str:
        return json.dumps(
            [dict(zip(("id", "name", "lastModified"), row)) for row in records]
        )

    first = make_body((1, "a", 5), (2, "b"), (3, "c"))
    third = make_body((4, "d"), (2, "B"), (1, " a", 6))
    assert run("payload_deltas", **make_fetch_tables(first, "[null]", third, "[]")) == [
        (3, 2, 1, "changed"),
        (3, 3, 1, "removed"),
        (3, 4, 1, "added"),
        *((4, record_id, 3, "removed") for record_id in (1, 2, 4)),
    ]


def test_schema_drift_counts_top_level_keys_once_even_in_failed_payloads(run):
    bodies = (
        '[{"id":1,"id":"1"},{"id":2},null]',
        '[{"id":3,"Name":{"name":1}}]',
        '{"id":4}',
    )
    assert run("payload_schema_drift", **make_fetch_tables(*bodies)) == [
        (1, "Name", "object", 1, at_second(2), at_second(2), False),
        (1, "id", "number", 2, at_second(1), at_second(2), True),
        (1, "id", "string", 1, at_second(1), at_second(1), False),
    ]


def test_traces_lost_updates_for_each_batch_kind_and_cause(run):
    batch_kinds = [(1, "direct"), (2, "feed"), (3, "direct"), (4, "fetch")]
    assert run(
        "trace_lost_updates",
        batches=[(n, kind, 10 * n, at_second(-n), 77) for n, kind in batch_kinds],
        db_contracts=[(77, 1, "T", "p", "@r")],
        direct_records=[(1, 0, "1", "n", "1", "s"), (3, 0, "2x", "", "1", "s")],
        feed=[
            (2, 0, "1", "n", "1e9"),
            (2, 1, "2", "n"),
            (2, 2, "3", ""),
            (2, 3, "4", "n"),
        ],
        responses=[(4, '[{"id":1}]', None, 200)],
        target_records=[{"id": n, "is_open": n < 4} for n in (1, 2, 3, 4)],
    ) == [
        (1, 4, "fetch", 40, "blocked", 1, 2, at_second(-4)),
        (2, 3, "direct", 30, "batch_failed", None, 2, at_second(-3)),
        (3, 2, "feed", 20, "rejected", None, 1, at_second(-2)),
    ]
