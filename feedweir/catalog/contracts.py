"""Validate that databases contain the objects a sync requires.

A contract specifies a table type, a stored procedure, and the parameter that must have that type.
Name matching is exact and case-sensitive, across all schemas of the contract's database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.frames import with_columns, alias_aggregates, project, union_by_name
from feedweir.functions.expressions import all_matching_cases
from feedweir.schema import Catalog

# Maps each problem code to its SQL condition and message expression, in reporting order.
_CONTRACT_CHECKS = {
    "type_missing": (
        "NOT table_type_exists",
        """format_string('User-defined table type "%s" does not exist', type_name)""",
    ),
    "procedure_missing": (
        "NOT stored_proc_exists",
        """format_string('Stored procedure "%s" does not exist', proc_name)""",
    ),
    "parameter_missing": (
        "stored_proc_exists AND actual_type IS NULL",
        "format_string('Stored procedure missing %s parameter', param_name)",
    ),
    "parameter_type": (
        "actual_type <> type_name",
        "format_string('%s parameter type is %s, expected %s', param_name, actual_type, type_name)",
    ),
}


def build_contract_report(contracts: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``table_type_exists``, ``stored_proc_exists`` and ``issues`` for each contract."""
    return project(
        _resolve_contracts(contracts, catalog),
        "contract_id",
        "db_id",
        "table_type_exists",
        "stored_proc_exists",
        issues=all_matching_cases(_CONTRACT_CHECKS.values()),
    )


def find_contract_issues(
    contracts: DataFrame, catalog: Catalog, *problems: str
) -> DataFrame:
    """Return a ``message`` per contract and ``problem``, optionally limited to ``problems``."""
    issues_sql = all_matching_cases(
        (condition, f"struct('{problem}' AS problem, {message} AS message)")
        for problem, (condition, message) in _CONTRACT_CHECKS.items()
        if problem in problems or not problems
    )
    needs_params = any(
        problem.startswith("parameter") for problem in problems or _CONTRACT_CHECKS
    )
    resolved = (_resolve_contracts if needs_params else _find_objects)(
        contracts, catalog
    )
    return resolved.selectExpr("contract_id", "db_id", f"inline({issues_sql})")


def missing_objects(contracts: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the required table types and procedures missing from each contract's database."""
    return find_contract_issues(contracts, catalog, "type_missing", "procedure_missing")


def find_parameter_issues(contracts: DataFrame, catalog: Catalog) -> DataFrame:
    """Return issues for existing procedures whose parameter is missing or has the wrong type."""
    return find_contract_issues(
        contracts, catalog, "parameter_missing", "parameter_type"
    )


def find_case_mismatches(contracts: DataFrame, catalog: Catalog) -> DataFrame:
    """Return missing objects that have a case-insensitive name match in their database.

    If several names match, ``deployed_name`` is the one that sorts first.
    """
    stack_sql = """stack(2, 'table_type', type_name, table_type_exists,
                          'procedure', proc_name, stored_proc_exists) AS (kind, name, found)"""
    required = _find_objects(contracts, catalog).selectExpr(
        "contract_id", "db_id", stack_sql
    )
    deployed = union_by_name(
        project(catalog.table_types, "db_id", "name", kind="'table_type'"),
        project(catalog.procedures, "db_id", "name", kind="'procedure'"),
    )
    join_key = ["db_id", "kind", "folded"]
    deployed_names = (
        with_columns(deployed, folded="lower(name)")
        .groupBy(join_key)
        .agg(*alias_aggregates(first="min(name)"))
    )
    matched = join_lookup(
        with_columns(required.filter("NOT found"), folded="lower(name)"),
        deployed_names,
        join_key,
    )
    return project(
        matched,
        "contract_id",
        "db_id",
        "kind",
        required_name="name",
        deployed_name="first",
    )


def add_contract_issues(
    fetches: DataFrame, contracts: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add each fetch's contract ``issues``, or null if its contract is unset or unknown."""
    issues = build_contract_report(contracts, catalog).select("contract_id", "issues")
    return join_lookup(fetches, issues, "contract_id", "left")


def filter_unblocked_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches for which :func:`add_contract_issues` found no issues."""
    return fetches.filter("(size(issues) > 0) IS NOT TRUE")


def add_issue_impact(issues: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the contract's blocked fetch and source counts and first blocked time to each issue."""
    blocked_stats = fetches.groupBy("contract_id").agg(
        *alias_aggregates(
            blocked_fetches="count(*)",
            blocked_sources="count(DISTINCT source_id)",
            first_blocked_at="min(requested_at)",
        )
    )
    impact = issues.join(blocked_stats, "contract_id", "left")
    return impact.fillna(0, ["blocked_fetches", "blocked_sources"])


def _resolve_contracts(contracts: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the required parameter's ``actual_type`` to the result of :func:`_find_objects`."""
    type_names = catalog.types.selectExpr(
        "db_id", "user_type_id", "name AS actual_type"
    )
    parameters = catalog.parameters.withColumnRenamed("name", "param_name")
    resolved = _find_objects(contracts, catalog)
    resolved = join_lookup(
        resolved, parameters, ["db_id", "object_id", "param_name"], "left"
    )
    return join_lookup(resolved, type_names, ["db_id", "user_type_id"], "left")


def _find_objects(contracts: DataFrame, catalog: Catalog) -> DataFrame:
    """Flag whether each contract's objects exist, using the lowest id for same-named procedures.

    Both joins reuse the shuffle from the preceding aggregation.
    """
    table_types = catalog.table_types.selectExpr(
        "db_id", "name AS type_name"
    ).distinct()
    procedures = (
        catalog.procedures.withColumnRenamed("name", "proc_name")
        .groupBy("db_id", "proc_name")
        .agg(*alias_aggregates(object_id="min(object_id)"))
    )
    joined = contracts.join(
        with_columns(table_types, has_type="true"), ["db_id", "type_name"], "left"
    )
    return with_columns(
        joined.join(procedures, ["db_id", "proc_name"], "left"),
        table_type_exists="has_type IS NOT NULL",
        stored_proc_exists="object_id IS NOT NULL",
    )
