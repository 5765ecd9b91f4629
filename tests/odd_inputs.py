"""Generate small input tables full of edge cases and malformed values. All data is synthetic.

IDs, sources, URLs and names have low cardinality to force collisions. The data is skewed toward one
batch, one ID and one source, batches arrive out of order, and some foreign keys have no match.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

IDS = [
    *map(str, range(1, 25)),
    *["7"] * 10,
    "007",
    " 8 ",
    "9.5",
    "-3",
    "0",
    "x",
    "null",
    "",
    None,
]
NAMES = [*["Ann", "Bo"] * 6, " Ann ", "ann", 'a "b"\n', "\U0001f600" * 128, " ", None]
VALUES = [
    *["1", "2.50"] * 9,
    "1.005",
    "-1.005",
    "0x10",
    "12abc",
    "-0",
    " ",
    "",
    "1e3",
    None,
]
STATUSES = [*["new", "done"] * 6, " new", "New", "Unknown", "", None]
TIMES = ["2024-11-02", "2024-12-03T10:00Z", "2024-12-03 10:00:00.1239-03:30", "", None]
COLUMNS = ["Id", "Name", "Value", "Status", "UpdatedAt", "No]tes", "Größe", "Code"]
TYPES = [
    "int",
    "nvarchar",
    "decimal",
    "nvarchar",
    "datetime2",
    "varbinary",
    "my type",
    "nchar",
]

_START = datetime(2024, 12, 12)


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        **_make_calls(rng),
        "target_records": _make_target(rng),
        **_make_catalog(rng),
    }


def _make_calls(rng: Random) -> dict[str, list]:
    tables: dict[str, list] = {
        "batches": [],
        "feed": [],
        "direct_records": [],
        "responses": [],
    }
    for batch_index in range(90):
        batch_id = 1000 * batch_index - 2000
        kind = ("feed", "fetch", "direct")[batch_index % 3]
        requested_at = _START + timedelta(
            hours=rng.choice([0, 1, 2, 30, 31, 75, 170, 250])
        )
        if rng.random() < 0.9:
            logged_kind = kind if rng.random() < 0.9 else rng.choice(["feed", "Fetch"])
            header = {"name": rng.choice(["Accept", "accept", None]), "value": None}
            tables["batches"].append(
                {
                    "batch_id": batch_id,
                    "kind": logged_kind,
                    "source_id": rng.choice([1, 1, 1, 2, 3]),
                    "requested_at": requested_at,
                    "contract_id": rng.choice([None, None, 99, 0, *range(12)[::4]]),
                    "url": rng.choice(
                        [*["https://a.example"] * 4, "https://b.example", None]
                    ),
                    "headers": rng.choice([None, [], [header, header, None]]),
                }
            )
        size = 150 if batch_index == 45 else rng.choice([0, 1, 2, 3, 5, 8])
        if kind == "feed":
            tables["feed"] += _make_feed_rows(rng, batch_id, size, requested_at)
        elif kind == "direct":
            tables["direct_records"] += _make_direct_rows(
                rng, batch_id, size, requested_at
            )
        elif rng.random() < 0.9:
            tables["responses"].append(
                _make_response(rng, batch_id, size, requested_at)
            )
    for name in ("feed", "direct_records", "responses"):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 4)
        rng.shuffle(tables[name])
    return tables


def _make_fields(rng: Random) -> list:
    fields = [rng.choice(pool) for pool in (IDS, NAMES, VALUES, STATUSES, TIMES)]
    if rng.random() < 0.02:
        index, invalid_value = rng.choice(
            [(2, "1e9"), (3, "s" * 51), (4, "2024-02-30")]
        )
        fields[index] = invalid_value
    return fields


def _make_feed_rows(
    rng: Random, batch_id: int, size: int, requested_at: datetime
) -> list[tuple]:
    return [
        (
            batch_id,
            pos,
            *_make_fields(rng),
            requested_at + timedelta(minutes=rng.choice([0, 0, 50])),
        )
        for pos in rng.sample(range(-1, size + size // 4), size)
    ]


def _make_direct_rows(
    rng: Random, batch_id: int, size: int, requested_at: datetime
) -> list[tuple]:
    timestamps = [None, requested_at + timedelta(microseconds=1999)]
    return [
        (batch_id, pos, *_make_fields(rng)[:4], rng.choice(timestamps))
        for pos in range(size)
    ]


def _make_response(
    rng: Random, batch_id: int, size: int, requested_at: datetime
) -> tuple:
    elements: list = []
    for _ in range(size):
        record = dict(
            zip(("id", "name", "value", "status", "lastModified"), _make_fields(rng))
        )
        type_overrides = [
            {},
            {"id": 7.0},
            {"value": True},
            {"value": [5]},
            {"lastModified": 1733e9},
        ]
        elements.append(rng.choice([record | rng.choice(type_overrides)] * 9 + [7]))
    body = rng.choice(
        [*[json.dumps(elements)] * 4, *['[{"id":7,"name":"Same"}]'] * 4, "[null]"]
    )
    failures = [
        ("ECONNABORTED", None, None),
        (None, 503, None),
        ("ECONNRESET", 200, "OK"),
    ]
    outcome = rng.choice([(None, 200, "OK")] * 7 + failures)
    latency = timedelta(seconds=rng.choice([-1, 2, 30, 30.001, 90000]))
    return (batch_id, body, *outcome, requested_at + latency)


def _make_target(rng: Random) -> list[tuple]:
    return [
        (
            record_id,
            rng.choice(NAMES),
            rng.choice([None, Decimal("0"), Decimal("1"), Decimal("-99999999.99")]),
            rng.choice(STATUSES),
            rng.choice([None, datetime(2024, 12, 3, 10), datetime(2024, 11, 3, 4, 15)]),
            record_id == 7 or rng.choice([True, True, True, False, None]),
        )
        for record_id in (*range(-1, 21), 2**40 + 22)
    ]


def _make_catalog(rng: Random) -> dict[str, list]:
    view_names = (
        "schemas",
        "table_types",
        "types",
        "columns",
        "procedures",
        "parameters",
    )
    schemas, table_types, types, columns, procedures, parameters = views = [
        [] for _ in view_names
    ]
    for db_id in range(5):
        schemas += [(db_id, 1, "dbo"), (db_id, 2, "Ünter")]
        types += [(db_id, type_id, name) for type_id, name in enumerate(TYPES)]
        for table_id in range(100, 108):
            name = rng.choice(["Rows", "Rows", "rows", "Other"])
            schema_id = rng.choice([1, 1, 1, 2, 9])
            table_types.append(
                (db_id, table_id, schema_id, name, table_id != 107, table_id)
            )
            types += [(db_id, table_id, name)] * (rng.random() < 0.9)
            for ordinal in range(rng.choice([0, 4, 5, 5, 5, 6, 8])):
                column_index = (
                    ordinal if rng.random() < 0.9 else rng.randrange(len(COLUMNS))
                )
                type_id = column_index if rng.random() < 0.97 else 77
                max_length = rng.choice([*[510 if ordinal == 1 else 100] * 9, -1, 3])
                columns.append(
                    (
                        db_id,
                        table_id,
                        3 * ordinal,
                        COLUMNS[column_index],
                        type_id,
                        max_length,
                        10,
                        2,
                        False,
                    )
                )
            procedures += [(db_id, table_id, rng.choice(["apply", "load"]), 1)] * (
                table_id != 106
            )
            parameter_type = rng.choice([100, 100, table_id, 0, 77])
            parameters.append((db_id, table_id, "@Rows", parameter_type, -1, True))
    type_names = ["Rows", "Other", "Gone"]
    procedure_names = ["apply", "Apply"]
    contracts = [
        (n, n % 6, rng.choice(type_names), rng.choice(procedure_names), param)
        for n, param in enumerate([*["@Rows"] * 24, *["@rows"] * 6])
    ]
    return {
        "db_contracts": contracts,
        **{f"cat_{n}": rows for n, rows in zip(view_names, views)},
    }
