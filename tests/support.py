"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.plans.sql import build_statement
from feedweir.schema import SCHEMAS

RUN_TIME = datetime(2025, 1, 1)


def make_arrow_table(schema: str, records: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling omitted columns with nulls.

    ``schema`` is either a key of ``SCHEMAS`` or a DDL string.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    mappings = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
        for r in records
    ]
    return pa.Table.from_pylist(mappings, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame via ``make_arrow_table``. Naive timestamps are treated as UTC."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return sorted(zip(*values), key=_order)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run the reference SQL statement ``name`` against the input tables in ``folder``."""
    return run_sql(folder, build_statement(name))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for got, want in zip(rows(actual), rows(expected)):
        assert got == want or all(map(_is_close, got, want)), f"{got} is not {want}"
    assert actual.num_rows == expected.num_rows


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _order(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
