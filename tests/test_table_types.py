from __future__ import annotations

from feedweir.plans import catalog
from tests.support import rows, write_tables


def test_ddl_declares_columns_with_type_specific_sizes(spark, tmp_path):
    columns = [
        ("Id", "int", 4, 10, 0, False),
        ("Name", "nvarchar", 510, 0, 0, False),
        ("A & <b>", "nvarchar", -1, 0, 0, True),
        ("Hash", "varbinary", 16, 0, 0, True),
        ("100%s", "decimal", 9, 10, 2, False),
        ("At", "datetime2", 7, 23, 3, False),
    ]
    inputs = write_tables(
        tmp_path,
        cat_schemas=[(1, 1, "s")],
        cat_table_types=[(1, 7, 1, "T", True, 70), (1, 8, 1, "NoColumns", True, 80)],
        cat_types=[(1, n, column[1]) for n, column in enumerate(columns)],
        cat_columns=[
            (1, 7, n, name, n, *rest) for n, (name, _, *rest) in enumerate(columns)
        ][::-1],
    )
    expected_ddl = """
CREATE TYPE [s].[T] AS TABLE
(
    [Id] int NOT NULL,
    [Name] nvarchar(255) NOT NULL,
    [A & <b>] nvarchar(MAX) NULL,
    [Hash] varbinary(16) NULL,
    [100%s] decimal(10,2) NOT NULL,
    [At] datetime2 NOT NULL
);
GO

"""
    assert rows(catalog.type_definitions(spark, inputs)) == [
        (1, 7, "s", "T", 6, expected_ddl)
    ]


def test_contract_issues_have_expected_messages_and_order(spark, tmp_path):
    missing_type_message = 'User-defined table type "%s" does not exist'
    cases = [
        ((1, "Rows", "apply", "@R"), []),
        (
            (2, "Rows", "apply", "@R"),
            [missing_type_message % "Rows", 'Stored procedure "apply" does not exist'],
        ),
        (
            (1, "rows", "apply", "@R"),
            [missing_type_message % "rows", "@R parameter type is Rows, expected rows"],
        ),
        (
            (1, "Rows", "apply", "@Untyped"),
            ["Stored procedure missing @Untyped parameter"],
        ),
        (
            (1, "Rows", "apply", "@Namesake"),
            ["Stored procedure missing @Namesake parameter"],
        ),
    ]
    inputs = write_tables(
        tmp_path,
        db_contracts=[(n, *contract) for n, (contract, _) in enumerate(cases)],
        cat_table_types=[(1, 7, 1, "Rows", False, 70), (1, 8, 2, "Rows", True, 80)],
        cat_types=[(1, 70, "Rows")],
        cat_procedures=[(1, 2, "apply", 1), (1, 1, "apply", 2)],
        cat_parameters=[
            (1, 1, "@R", 70),
            (1, 1, "@Untyped", 99),
            (1, 2, "@Namesake", 70),
        ],
    )
    report_df = catalog.verify_database_objects(spark, inputs)
    assert rows(report_df, "contract_id", "issues") == [
        (n, case[1]) for n, case in enumerate(cases)
    ]
