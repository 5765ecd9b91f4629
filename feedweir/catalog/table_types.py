"""Generate DDL for user-defined table types from catalog snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.distributed.joins import join_lookup
from feedweir.frames import alias_aggregates, project
from feedweir.schema import Catalog

TYPE_KEY = ("db_id", "type_table_object_id")
SCRIPT_ORDER = ("schema_name", "type_name", "type_table_object_id")

# Data types declared with a size, grouped by unit: bytes, characters or digits.
_BYTE_LENGTH_TYPES = ("char", "varchar", "binary", "varbinary")
_UNICODE_TYPES = ("nchar", "nvarchar")
_DECIMAL_TYPES = ("decimal", "numeric")
_UNLIMITED_LENGTH = -1

# The placeholders are the schema name, type name and column declarations.
_CREATE_TYPE_TEMPLATE = r"\nCREATE TYPE [%s].[%s] AS TABLE\n(\n    %s\n);\nGO\n\n"
_COLUMN_SEPARATOR = r",\n    "


def get_user_type_columns(catalog: Catalog) -> DataFrame:
    """Return the columns of user-defined table types with their ``data_type`` (null if unknown)."""
    table_types = catalog.table_types.filter("is_user_defined").selectExpr(
        *TYPE_KEY, "schema_id", "name AS type_name"
    )
    columns = catalog.columns.withColumnsRenamed(
        {"object_id": "type_table_object_id", "name": "column_name"}
    )
    data_types = catalog.types.selectExpr("db_id", "user_type_id", "name AS data_type")
    table_type_columns = join_lookup(columns, table_types, TYPE_KEY)
    return join_lookup(
        table_type_columns, data_types, ["db_id", "user_type_id"], "left"
    )


def build_column_declarations(catalog: Catalog) -> DataFrame:
    """Build a ``declaration`` for each table type column with a known data type and schema.

    Names are not escaped, and only character, binary and decimal types get a size.
    """
    schemas = catalog.schemas.selectExpr("db_id", "schema_id", "name AS schema_name")
    typed_columns = get_user_type_columns(catalog).filter("data_type IS NOT NULL")
    size_sql = f"""CASE
        WHEN data_type IN {_DECIMAL_TYPES} THEN concat_ws(',', string(precision), string(scale))
        WHEN data_type NOT IN {_BYTE_LENGTH_TYPES + _UNICODE_TYPES} THEN NULL
        WHEN max_length = {_UNLIMITED_LENGTH} THEN 'MAX'
        ELSE string(max_length DIV IF(data_type IN {_UNICODE_TYPES}, 2, 1))
    END"""
    suffix_sql = f"coalesce('(' || {size_sql} || ')', '')"
    nullability_sql = "IF(is_nullable, ' NULL', ' NOT NULL')"
    return project(
        join_lookup(typed_columns, schemas, ["db_id", "schema_id"]),
        *TYPE_KEY,
        "column_id",
        "schema_name",
        "type_name",
        "column_name",
        declaration=f"concat('[', column_name, '] ', data_type, {suffix_sql}, {nullability_sql})",
    )


def build_type_layouts(catalog: Catalog) -> DataFrame:
    """Collect ordered ``column_names`` and ``declarations`` for each table type that has columns.

    Array sizes are bounded by the database's limit on columns per table.
    """
    sorted_sql = "sort_array(collect_list(struct(column_id, column_name, declaration)))"
    return (
        build_column_declarations(catalog)
        .groupBy(*TYPE_KEY, "schema_name", "type_name")
        .agg(
            *alias_aggregates(
                column_names=f"{sorted_sql}.column_name",
                declarations=f"{sorted_sql}.declaration",
            )
        )
    )


def build_type_definitions(catalog: Catalog) -> DataFrame:
    """Build a ``CREATE TYPE`` statement (``ddl``) per table type, without keys or defaults."""
    columns_sql = f"array_join(declarations, '{_COLUMN_SEPARATOR}')"
    return project(
        build_type_layouts(catalog),
        *TYPE_KEY,
        "schema_name",
        "type_name",
        column_count="size(declarations)",
        ddl=f"format_string('{_CREATE_TYPE_TEMPLATE}', schema_name, type_name, {columns_sql})",
    )


def build_database_scripts(definitions: DataFrame) -> DataFrame:
    """Concatenate each database's DDL into one ``script``, ordered by schema and type name."""
    statements_sql = (
        f"sort_array(collect_list(struct({', '.join(SCRIPT_ORDER)}, ddl))).ddl"
    )
    aggregates = alias_aggregates(
        types="count(*)", script=f"array_join({statements_sql}, '')"
    )
    return definitions.groupBy("db_id").agg(*aggregates)
