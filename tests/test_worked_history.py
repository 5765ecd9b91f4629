"""History report tests on six records across seven batches, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from feedweir.cli import JOBS
from tests.support import RUN_TIME, rows, write_tables


def december(day: int) -> datetime:
    return datetime(2024, 12, day)


TARGET = [
    (1, "Ann", 10, "new", december(5), True),
    (2, " Bo", None, None, None, True),
    (3, "Cy", 7, "new", december(1), False),
    (4, "Di", 1, "new", december(20), True),
    (5, "Ed", 2, "new", december(1), None),
    (6, "Flo", 3, "new", december(30), True),
]

# Batch 40 is not logged, 50 fails staging, 60 was requested before 30, and 70 has no rows.
BATCHES = [
    (10, "feed", 1, december(10)),
    (20, "feed", 2, december(10)),
    (30, "feed", 1, december(18)),
    (50, "feed", 2, december(19)),
    (60, "feed", 2, december(17)),
    (70, "feed", 2, december(19)),
]

FEED = [
    (10, 0, "1", "Ann", "10", "new", "2024-12-06"),
    (10, 1, "2", " Bo", "5", "", "2024-12-02"),
    (10, 2, "3", "Cy", "8", "done", "2024-12-09"),
    (10, 3, "9", "Nine", "9", "new", "2024-12-09"),
    (20, 0, "1", "Ann", "20", "done", "2024-12-04"),
    (20, 0, "1", "Ann", "20", "done", "2024-12-04"),
    (20, 1, "2", "Bo", "5", "Unknown", "2024-12-02"),
    (20, 2, "1", "Duplicate", "99", "x", "2024-12-31"),
    (30, 0, "1", "Ann", "10", "new", "2024-12-05"),
    (40, 0, "3", "Cyd", "6", "done", "2024-12-03"),
    (40, 1, "5", "Ed", "2", "new", ""),
    (40, 2, "6", "Flo", "4", "new", "2024-12-30"),
    (50, 0, "4", "Lost", "1", "new", ""),
    (50, 1, "9", "Unfit", "1e9", "new", ""),
    (60, 0, "4", "Di", "1", "new", "2024-12-19"),
    (60, 1, "2", "", "1", "new", ""),
]

EXPECTED = {
    "update_change_log": [
        (1, 10, "Ann", "Ann", 10, 10, "new", "new", ["updated_at"]),
        (1, 20, "Ann", "Ann", 10, 20, "new", "done", ["value", "status", "updated_at"]),
        (1, 30, "Ann", "Ann", 20, 10, "done", "new", ["value", "status", "updated_at"]),
        (
            2,
            10,
            " Bo",
            "Bo",
            None,
            5,
            None,
            "Unknown",
            ["name", "value", "status", "updated_at"],
        ),
        (2, 20, "Bo", "Bo", 5, 5, "Unknown", "Unknown", []),
        (4, 60, "Di", "Di", 1, 1, "new", "new", ["updated_at"]),
        (6, 40, "Flo", "Flo", 3, 4, "new", "new", ["value"]),
    ],
    "record_versions": [
        (1, 1, "Ann", 10, "new", None, 20, False),
        (1, 2, "Ann", 20, "done", 20, 30, False),
        (1, 3, "Ann", 10, "new", 30, None, True),
        (2, 1, " Bo", None, None, None, 10, False),
        (2, 2, "Bo", 5, "Unknown", 10, None, True),
        (3, 1, "Cy", 7, "new", None, None, True),
        (4, 1, "Di", 1, "new", None, None, True),
        (5, 1, "Ed", 2, "new", None, None, True),
        (6, 1, "Flo", 3, "new", None, 40, False),
        (6, 2, "Flo", 4, "new", 40, None, True),
    ],
    "preview_sync_changes": [
        (2, "name", " Bo", "Bo", 20),
        (2, "status", None, "Unknown", 20),
        (2, "updated_at", None, "2024-12-02T00:00:00.000Z", 20),
        (2, "value", None, "5.00", 20),
        (4, "updated_at", "2024-12-20T00:00:00.000Z", "2024-12-19T00:00:00.000Z", 60),
        (6, "value", "3.00", "4.00", 40),
    ],
    "net_updates": [
        (2, 20, "Bo", 5, "Unknown", december(2)),
        (4, 60, "Di", 1, "new", december(19)),
        (6, 40, "Flo", 4, "new", december(30)),
    ],
    "target_as_of": [
        (1, "Ann", 20, "done", december(4), True, 20),
        (2, "Bo", 5, "Unknown", december(2), True, 20),
        (*TARGET[2], None),
        (4, "Di", 1, "new", december(19), True, 60),
        (*TARGET[4], None),
        (*TARGET[5], None),
    ],
    "merge_newest_wins": [
        (1, "Ann", 10, "new", december(6), True, 10),
        (2, "Bo", 5, "Unknown", december(2), True, 20),
        (*TARGET[2], None),
        (*TARGET[3], None),
        (*TARGET[4], None),
        (6, "Flo", 4, "new", december(30), True, 40),
    ],
    "stale_overwrites": [
        (1, 20, 10, december(6), december(4), True),
        (4, 60, None, december(20), december(19), False),
    ],
    "status_transitions": [
        (None, "Unknown", 1, 1, 1.0),
        ("Unknown", "Unknown", 1, 1, 1.0),
        ("done", "new", 1, 1, 1.0),
        ("new", "done", 1, 1, 0.25),
        ("new", "new", 3, 3, 0.75),
    ],
    "value_reconciliation": [
        (10, 2, 15, 10, 19),
        (20, 2, 25, 15, 29),
        (30, 1, 10, 20, 19),
        (40, 1, 4, 3, 20),
        (60, 1, 1, 1, 20),
    ],
    "daily_open_totals": [
        (date(2024, 12, day), *totals)
        for days, status_totals in [
            ((10, 17), [("Unknown", 1, 5), ("done", 1, 20), ("new", 2, 4)]),
            ((18, 19), [("Unknown", 1, 5), ("new", 3, 14)]),
        ]
        for day in days
        for totals in status_totals
    ],
    "skipped_id_backlog": [
        (3, "closed", 2, 10, 40, "Cyd", 6, "done", december(3)),
        (5, "closed", 1, 40, 40, "Ed", 2, "new", RUN_TIME),
        (9, "missing", 1, 10, 10, "Nine", 9, "new", december(9)),
    ],
    "cross_source_conflicts": [(1, 2, 3, 2, 2, 1), (2, 2, 2, 1, 0, 2)],
    "unrefreshed_open_records": [
        (2, december(10), 22),
        (4, december(17), 15),
        (6, None, 2),
    ],
    "trace_lost_updates": [(2, 60, "feed", 2, "rejected", 20, 1, december(17))],
    "update_counts": [
        (10, 2, 2, 1, 1),
        (20, 2, 0, 0, 0),
        (30, 1, 0, 0, 0),
        (40, 1, 2, 2, 0),
        (60, 1, 0, 0, 0),
        (70, 0, 0, 0, 0),
    ],
    "staging_failures_by_source": [(2, "value", 1, 1, 1)],
    "source_scorecard": [
        ("all", None, None, 6, 1, 10, 2, 6, 1, 1, 6 / 10),
        ("day", 1, date(2024, 12, 10), 1, 0, 4, 0, 2, 1, 1, 2 / 4),
        ("day", 1, date(2024, 12, 18), 1, 0, 1, 0, 1, 0, 0, 1.0),
        ("day", 2, date(2024, 12, 10), 1, 0, 3, 1, 2, 0, 0, 2 / 3),
        ("day", 2, date(2024, 12, 17), 1, 0, 2, 1, 1, 0, 0, 1 / 2),
        ("day", 2, date(2024, 12, 19), 2, 1, 0, 0, 0, 0, 0, None),
        ("source", 1, None, 2, 0, 5, 0, 3, 1, 1, 3 / 5),
        ("source", 2, None, 4, 1, 5, 2, 3, 0, 0, 3 / 5),
    ],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    feed = [(*row, december(21)) for row in FEED]
    input_dir = tmp_path_factory.mktemp("history")
    return write_tables(input_dir, target_records=TARGET, batches=BATCHES, feed=feed)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected(spark, inputs, name):
    assert rows(JOBS[name](spark, inputs)) == EXPECTED[name]
