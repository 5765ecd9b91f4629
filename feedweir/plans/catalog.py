"""Validation, DDL generation and audit jobs over the catalog snapshots of multiple databases."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedweir.catalog import contracts, drift, families, integrity, table_types
from feedweir.catalog.table_types import SCRIPT_ORDER, build_type_layouts
from feedweir.distributed.scratch import materialize
from feedweir.sources.exports import write_scripts
from feedweir.sources.store import OutputStore
from feedweir.sources.tables import Inputs, Tables


def verify_database_objects(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check that each contract's database has the required table type, procedure and parameter."""
    tables = Tables(spark, inputs)
    return contracts.build_contract_report(tables.contracts, tables)


def missing_objects(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the table types and procedures to deploy, one row per contract and object."""
    tables = Tables(spark, inputs)
    return contracts.missing_objects(tables.contracts, tables)


def parameter_issues(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find deployed procedures whose required parameter is missing or has the wrong type."""
    tables = Tables(spark, inputs)
    return contracts.find_parameter_issues(tables.contracts, tables)


def miscased_objects(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find objects that appear missing only due to a name case mismatch and need no deployment."""
    tables = Tables(spark, inputs)
    return contracts.find_case_mismatches(tables.contracts, tables)


def contract_issue_impact(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the fetches blocked by each contract issue, to help prioritize fixes."""
    tables = Tables(spark, inputs)
    issues = contracts.find_contract_issues(tables.contracts, tables)
    issues = issues.select("contract_id", "problem", "db_id", "message")
    return contracts.add_issue_impact(issues, tables.calls("fetch"))


def type_columns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the column declarations of every user-defined table type."""
    return table_types.build_column_declarations(Tables(spark, inputs)).drop(
        "column_name"
    )


def type_definitions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Generate a ``CREATE TYPE`` statement for each user-defined table type."""
    return table_types.build_type_definitions(Tables(spark, inputs))


def script_table_types(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Return each database's table type DDL script and publish it as text under ``scripts``."""
    definitions = materialize(table_types.build_type_definitions(Tables(spark, inputs)))
    write = partial(write_scripts, definitions, SCRIPT_ORDER)
    OutputStore(spark, output).save_files("scripts", write)
    return table_types.build_database_scripts(definitions)


def type_repair_scripts(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Return DDL for each missing required type and publish it as text under ``scripts``."""
    tables = Tables(spark, inputs)
    definitions = table_types.build_type_definitions(tables)
    repair_scripts = materialize(
        drift.build_repair_scripts(tables.contracts, tables, definitions)
    )
    write = partial(
        write_scripts, repair_scripts.filter("ddl IS NOT NULL"), ["type_name"]
    )
    OutputStore(spark, output).save_files("scripts", write)
    return repair_scripts


def staging_layout_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find mismatches between deployed required table types and the five-column staging schema."""
    tables = Tables(spark, inputs)
    return drift.staging_layout_audit(tables.contracts, build_type_layouts(tables))


def type_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find table types with the same name but different definitions across databases."""
    return drift.type_drift(build_type_layouts(Tables(spark, inputs)))


def type_column_diff(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Diff the columns of each drifted table type against its most common definition."""
    return drift.type_column_diff(
        materialize(build_type_layouts(Tables(spark, inputs)))
    )


def table_type_usage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize each table type's dependents, for review before dropping or recreating it."""
    tables = Tables(spark, inputs)
    return integrity.summarize_type_usage(tables.contracts, tables)


def lossy_type_columns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find columns that the generated DDL would omit or fail to recreate exactly."""
    return integrity.find_lossy_columns(Tables(spark, inputs))


def catalog_dangling_references(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find dangling references in the snapshots, which scripts and checks would silently drop."""
    return integrity.find_dangling_references(Tables(spark, inputs))


def type_families(
    spark: SparkSession, inputs: Inputs, min_percent: int = 70
) -> DataFrame:
    """Cluster each database's near-duplicate table types as candidates for consolidation."""
    return families.cluster_table_types(
        materialize(build_type_layouts(Tables(spark, inputs))), min_percent
    )
