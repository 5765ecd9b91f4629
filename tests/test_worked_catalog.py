"""Catalog audit tests on three small databases, with hand-computed expected results.

Databases 1 and 2 define the same ``Rows`` type under different IDs. Database 3 has a ``Rows`` type
with schema drift, an unused type, and several dangling references. Database 4 has no snapshot.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from feedweir.cli import JOBS
from tests.support import rows, write_tables

INT, NVARCHAR, DECIMAL, DATETIME, ALIAS = range(5)
TYPE_NAMES = ["int", "nvarchar", "decimal", "datetime2", "my type"]

ID = ("Id", INT, 4, 0, 0)
NAME = ("Name", NVARCHAR, 510, 0, 0)
VALUE = ("Value", DECIMAL, 9, 10, 2)
COLUMNS = {
    (1, 7): [ID, NAME, VALUE],
    (2, 8): [ID, NAME, VALUE],
    (3, 7): [
        ("Name", NVARCHAR, -1, 0, 0),
        ID,
        ("At", DATETIME, 7, 23, 3),
        ("Lost", 99, 0, 0, 0),
    ],
    (3, 8): [("a]b", ALIAS, 0, 0, 0)],
}

TABLES = {
    "cat_schemas": [(db, 1, "dbo") for db in (1, 2, 3)],
    "cat_table_types": [
        (1, 7, 1, "Rows", True, 70),
        (2, 8, 1, "Rows", True, 80),
        (3, 7, 1, "Rows", True, 70),
        (3, 8, 5, "Spare", True, 80),
        (3, 9, 1, "Builtin", False, 70),
    ],
    "cat_types": [
        *(
            (db, type_id, name)
            for db in (1, 2, 3)
            for type_id, name in enumerate(TYPE_NAMES)
        ),
        (1, 70, "Rows"),
        (2, 80, "Rows"),
        (3, 70, "Rows"),
    ],
    "cat_columns": [
        (*type_key, 10 * ordinal, *column, False)
        for type_key, columns in COLUMNS.items()
        for ordinal, column in enumerate(columns, 1)
    ],
    "cat_procedures": [
        (1, 1, "apply"),
        (1, 2, "apply"),
        (1, 3, "Zap"),
        (3, 1, "apply"),
    ],
    "cat_parameters": [
        *((1, procedure_id, "@r", 70) for procedure_id in (1, 2, 3)),
        (1, 3, "@again", 70),
        (3, 1, "@r", INT),
        (3, 2, "@r", 70),
        (3, 2, "@x", 98),
    ],
    "db_contracts": [
        (1, 1, "Rows", "apply", "@r"),
        (3, 3, "Rows", "apply", "@r"),
        (4, 4, "Rows", "apply", "@r"),
        (5, 1, "rows", "apply", "@none"),
    ],
    "batches": [
        (1, "fetch", 6, datetime(2024, 12, 9), 4),
        (2, "fetch", 6, datetime(2024, 12, 2), 4),
        (3, "feed", 7, datetime(2024, 12, 1), 4),
    ],
}

ID_SQL = "[Id] int NOT NULL"
NAME_SQL = "[Name] nvarchar(255) NOT NULL"
VALUE_SQL = "[Value] decimal(10,2) NOT NULL"
STATUS_SQL = "[Status] nvarchar(50) NOT NULL"
TIME_SQL = "[UpdatedAt] datetime2 NOT NULL"
LONG_NAME_SQL = "[Name] nvarchar(MAX) NOT NULL"
AT_SQL = "[At] datetime2 NOT NULL"
STATEMENT = f"""
CREATE TYPE [dbo].[Rows] AS TABLE
(
    {ID_SQL},
    {NAME_SQL},
    {VALUE_SQL}
);
GO

"""
MISSING_TYPE_MESSAGE = 'User-defined table type "%s" does not exist'
BLOCKED = (2, 1, datetime(2024, 12, 2))
UNUSED = (0, 0, None)

EXPECTED = {
    "contract_issue_impact": [
        (3, "parameter_type", 3, "@r parameter type is int, expected Rows", *UNUSED),
        (
            4,
            "procedure_missing",
            4,
            'Stored procedure "apply" does not exist',
            *BLOCKED,
        ),
        (4, "type_missing", 4, MISSING_TYPE_MESSAGE % "Rows", *BLOCKED),
        (
            5,
            "parameter_missing",
            1,
            "Stored procedure missing @none parameter",
            *UNUSED,
        ),
        (5, "type_missing", 1, MISSING_TYPE_MESSAGE % "rows", *UNUSED),
    ],
    "staging_layout_audit": [
        (1, 7, 4, STATUS_SQL, None),
        (1, 7, 5, TIME_SQL, None),
        (3, 7, 1, ID_SQL, LONG_NAME_SQL),
        (3, 7, 2, NAME_SQL, ID_SQL),
        (3, 7, 3, VALUE_SQL, AT_SQL),
        (3, 7, 4, STATUS_SQL, None),
        (3, 7, 5, TIME_SQL, None),
    ],
    "type_drift": [
        ("dbo", "Rows", f"{ID_SQL}, {NAME_SQL}, {VALUE_SQL}", 2, 1, True),
        ("dbo", "Rows", f"{LONG_NAME_SQL}, {ID_SQL}, {AT_SQL}", 1, 3, False),
    ],
    "type_column_diff": [
        (3, 7, "At", "extra", None, AT_SQL),
        (3, 7, "Id", "moved", ID_SQL, ID_SQL),
        (3, 7, "Name", "changed", NAME_SQL, LONG_NAME_SQL),
        (3, 7, "Value", "missing", VALUE_SQL, None),
    ],
    "type_repair_scripts": [(1, "rows", None, 0, 0), (4, "Rows", STATEMENT, 2, 2)],
    "table_type_usage": [
        (1, 7, "Rows", ["Zap", "apply", "apply"], 1, False),
        (2, 8, "Rows", [], 0, True),
        (3, 7, "Rows", [], 1, False),
        (3, 8, "Spare", [], 0, True),
    ],
    "lossy_type_columns": [
        (3, 7, 30, "scale_lost", "Rows", "At"),
        (3, 7, 40, "dropped", "Rows", "Lost"),
        (3, 8, 10, "unescaped_name", "Spare", "a]b"),
        (3, 8, 10, "unquoted_type", "Spare", "a]b"),
    ],
    "catalog_dangling_references": [
        (3, "column_type", 99, 1),
        (3, "parameter_procedure", 2, 2),
        (3, "parameter_type", 98, 1),
        (3, "type_body", 9, 1),
        (3, "type_entry", 80, 1),
        (3, "type_schema", 5, 1),
    ],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("catalog"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected(spark, inputs, name):
    assert rows(JOBS[name](spark, inputs)) == EXPECTED[name]
