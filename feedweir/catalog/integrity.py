"""Per-database audits of type dependencies, lossy column DDL and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.catalog.table_types import TYPE_KEY, get_user_type_columns
from feedweir.distributed.joins import join_lookup
from feedweir.frames import alias_aggregates, project, union_by_name
from feedweir.functions.expressions import all_matching_cases
from feedweir.schema import Catalog

_OBJECT_KEY = ("db_id", "object_id")

# Types whose scale is omitted from generated declarations, and the database's default scale.
_SCALED_TIME_TYPES = ("time", "datetime2", "datetimeoffset")
_DEFAULT_TIME_SCALE = 7


def summarize_type_usage(contracts: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the dependent procedures and contract count for each user-defined table type."""
    table_types = catalog.table_types.filter("is_user_defined").selectExpr(
        *TYPE_KEY, "user_type_id", "name AS type_name"
    )
    join_key = ["db_id", "user_type_id"]
    # Filter out built-in types first to avoid collecting every procedure that uses, say, `int`.
    params = join_lookup(
        catalog.parameters, table_types.select(join_key), join_key, "semi"
    )
    dependent_procedures = (
        join_lookup(
            params.select(*join_key, "object_id").distinct(),
            catalog.procedures,
            _OBJECT_KEY,
        )
        .groupBy(join_key)
        .agg(*alias_aggregates(used_by="sort_array(collect_list(name))"))
    )
    contract_counts = contracts.groupBy("db_id", "type_name").agg(
        *alias_aggregates(contract_count="count(*)")
    )
    type_usage = join_lookup(table_types, dependent_procedures, join_key, "left")
    return project(
        join_lookup(type_usage, contract_counts, ["db_id", "type_name"], "left"),
        *TYPE_KEY,
        "type_name",
        used_by="coalesce(used_by, array())",
        contract_count="coalesce(contract_count, 0)",
        unused="used_by IS NULL AND contract_count IS NULL",
    )


def find_lossy_columns(catalog: Catalog) -> DataFrame:
    """Return each ``problem`` that prevents the generated DDL from recreating a column exactly."""
    checks = [
        ("data_type IS NULL", "'dropped'"),
        (
            f"data_type IN {_SCALED_TIME_TYPES} AND scale <> {_DEFAULT_TIME_SCALE}",
            "'scale_lost'",
        ),
        ("contains(column_name, ']')", "'unescaped_name'"),
        ("data_type RLIKE '[^A-Za-z0-9_]'", "'unquoted_type'"),
    ]
    return get_user_type_columns(catalog).selectExpr(
        *TYPE_KEY,
        "column_id",
        f"explode({all_matching_cases(checks)}) AS problem",
        "type_name",
        "column_name",
    )


def find_dangling_references(catalog: Catalog) -> DataFrame:
    """Return referenced ids missing from a snapshot, with their reference count as ``referrers``.

    References and existing ids are each unioned and tagged by object kind, so a single anti join
    checks all six relationships.
    """

    def unpivot_references(view: DataFrame, *links: tuple[str, str, str]) -> DataFrame:
        rows = ", ".join(
            f"'{link}', '{kind}', {column}" for link, column, kind in links
        )
        return view.selectExpr(
            "db_id", f"stack({len(links)}, {rows}) AS (link, kind, missing_id)"
        )

    def select_ids(view: DataFrame, column: str, kind: str) -> DataFrame:
        return project(view, "db_id", kind=f"'{kind}'", missing_id=column)

    references = union_by_name(
        unpivot_references(
            catalog.table_types,
            ("type_schema", "schema_id", "schema"),
            ("type_entry", "user_type_id", "type"),
            ("type_body", "type_table_object_id", "table"),
        ),
        unpivot_references(catalog.columns, ("column_type", "user_type_id", "type")),
        unpivot_references(
            catalog.parameters,
            ("parameter_type", "user_type_id", "type"),
            ("parameter_procedure", "object_id", "procedure"),
        ),
    )
    existing_ids = union_by_name(
        select_ids(catalog.schemas, "schema_id", "schema"),
        select_ids(catalog.types, "user_type_id", "type"),
        select_ids(catalog.columns, "object_id", "table"),
        select_ids(catalog.procedures, "object_id", "procedure"),
    )
    reference_counts = references.groupBy(references.columns).agg(
        *alias_aggregates(referrers="count(*)")
    )
    dangling = reference_counts.join(
        existing_ids.distinct(), existing_ids.columns, "anti"
    )
    return dangling.select("db_id", "link", "missing_id", "referrers")
