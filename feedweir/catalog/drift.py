"""Detect table type drift from the staging layout or across databases, and build repair scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.catalog.table_types import TYPE_KEY
from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.frames import with_columns, alias_aggregates, project
from feedweir.functions.expressions import case_when, string_literal
from feedweir.schema import STAGING_COLUMNS, Catalog

_TYPE_NAME_COLUMNS = ("schema_name", "type_name")
_LAYOUT_SQL = "array_join(declarations, ', ')"


def staging_layout_audit(contracts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each position (``place``) where a contract's type differs from the staging layout."""
    expected = ", ".join(
        string_literal(column.declaration) for column in STAGING_COLUMNS
    )
    pairs_sql = f"zip_with(array({expected}), declarations, (e, a) -> struct(e expected, a actual))"
    pairs = layouts.selectExpr(
        *TYPE_KEY, "type_name", f"posexplode({pairs_sql}) AS (index, pair)"
    )
    mismatches = pairs.filter("pair.expected IS DISTINCT FROM pair.actual")
    return join_lookup(contracts, mismatches, ["db_id", "type_name"]).selectExpr(
        "contract_id", "type_table_object_id", "index + 1 AS place", "pair.*"
    )


def type_drift(layouts: DataFrame) -> DataFrame:
    """Return each layout and its database count for type names with multiple layouts.

    The standard layout is the one used by the most databases, with ties broken by sort order.
    """
    variants = materialize(_count_layout_variants(layouts))
    standards = project(
        _select_standard_layouts(variants),
        *_TYPE_NAME_COLUMNS,
        standard="standard.layout",
    )
    return project(
        join_lookup(variants, standards, _TYPE_NAME_COLUMNS),
        *_TYPE_NAME_COLUMNS,
        "layout",
        "db_count",
        first_db_id="first.db_id",
        is_standard="layout = standard",
    )


def type_column_diff(layouts: DataFrame) -> DataFrame:
    """Return the ``missing``, ``extra``, ``changed`` and ``moved`` columns of each drifted type.

    Columns are matched by name against the first type with the standard layout. If a column name
    is duplicated, only its first occurrence is compared.
    """
    with_standard = join_lookup(
        layouts,
        _select_standard_layouts(_count_layout_variants(layouts)),
        _TYPE_NAME_COLUMNS,
    )
    unpivoted = with_standard.filter(f"{_LAYOUT_SQL} <> standard.layout").selectExpr(
        *TYPE_KEY,
        """stack(2, true, standard.first.column_names, standard.first.declarations,
                    false, column_names, declarations) AS (is_usual, names, declarations)""",
    )
    columns = with_columns(
        unpivoted.selectExpr("*", "posexplode(names) AS (place, column_name)"),
        column="struct(place, declarations[place] AS declaration)",
    )
    matched = columns.groupBy(*TYPE_KEY, "column_name").agg(
        *alias_aggregates(
            usual="min(IF(is_usual, column, NULL))",
            own="min(IF(is_usual, NULL, column))",
        )
    )
    change_cases = [
        ("own IS NULL", "'missing'"),
        ("usual IS NULL", "'extra'"),
        ("usual.declaration <> own.declaration", "'changed'"),
        ("usual.place <> own.place", "'moved'"),
    ]
    return project(
        matched,
        *TYPE_KEY,
        "column_name",
        change=case_when(change_cases),
        expected="usual.declaration",
        actual="own.declaration",
    ).filter("change IS NOT NULL")


def build_repair_scripts(
    contracts: DataFrame, catalog: Catalog, definitions: DataFrame
) -> DataFrame:
    """Return the most common DDL in other databases for each required type a database is missing.

    ``donors`` counts the databases using that DDL, and ``variants`` counts the distinct candidates.
    """
    existing_types = project(catalog.table_types, "db_id", type_name="name").distinct()
    required_types = contracts.select("db_id", "type_name").distinct()
    most_common_ddl = (
        definitions.groupBy("type_name", "ddl")
        .agg(*alias_aggregates(donors="count(DISTINCT db_id)"))
        .groupBy("type_name")
        .agg(
            *alias_aggregates(
                ddl="min(struct(-donors, ddl)).ddl",
                donors="max(donors)",
                variants="count(*)",
            )
        )
    )
    missing_types = required_types.join(existing_types, ["db_id", "type_name"], "anti")
    return project(
        join_lookup(missing_types, most_common_ddl, "type_name", "left"),
        "db_id",
        "type_name",
        "ddl",
        donors="coalesce(donors, 0)",
        variants="coalesce(variants, 0)",
    )


def _count_layout_variants(layouts: DataFrame) -> DataFrame:
    """Count databases per type name and layout, keeping the lowest-keyed type as ``first``."""
    first_type_sql = f"min(struct({', '.join(TYPE_KEY)}, column_names, declarations))"
    return (
        with_columns(layouts, layout=_LAYOUT_SQL)
        .groupBy(*_TYPE_NAME_COLUMNS, "layout")
        .agg(*alias_aggregates(db_count="count(DISTINCT db_id)", first=first_type_sql))
    )


def _select_standard_layouts(variants: DataFrame) -> DataFrame:
    """Select the most common variant as ``standard`` for each type name with multiple layouts."""
    aggregates = alias_aggregates(
        standard="min(struct(-db_count, layout, first))", variants="count(*)"
    )
    return variants.groupBy(*_TYPE_NAME_COLUMNS).agg(*aggregates).filter("variants > 1")
