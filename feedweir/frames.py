"""Helpers for ``selectExpr``, ``agg`` and ``unionByName``, with keywords as column aliases."""

from __future__ import annotations

from collections.abc import Container, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_aggregates(**aggregates: str) -> list[Column]:
    """Build columns for ``agg``, aliasing each expression to its keyword."""
    return [F.expr(expr) for expr in _alias_expressions(aggregates)]


def project(frame: DataFrame, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns`` followed by ``expressions``, aliasing each expression to its keyword."""
    return frame.selectExpr(*columns, *_alias_expressions(expressions))


def with_columns(frame: DataFrame, **expressions: str) -> DataFrame:
    """Append columns, dropping any of the same name. Expressions resolve against the input."""
    return project(frame, _star_except(frame, expressions), **expressions)


def with_columns_no_pushdown(frame: DataFrame, **expressions: str) -> DataFrame:
    """Like :func:`with_columns`, but block predicate pushdown through expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a field once per reference. A single-row generator keeps filters above the parse.
    """
    generator = f"inline(array(struct({', '.join(_alias_expressions(expressions))})))"
    return frame.selectExpr(_star_except(frame, expressions), generator)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS `{name}`" for name, expr in expressions.items()]


def _star_except(frame: DataFrame, names: Container[str]) -> str:
    excluded_cols = ", ".join(f"`{name}`" for name in frame.columns if name in names)
    return f"* EXCEPT ({excluded_cols})" if excluded_cols else "*"
