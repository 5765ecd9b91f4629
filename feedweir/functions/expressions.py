"""SQL builders for literals, structs and conditional expressions."""

from __future__ import annotations

from collections.abc import Iterable


def string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from ``columns``. Struct equality is null-safe for each field."""
    return f"struct({', '.join(f'`{name}`' for name in columns)})"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the value of the first matching ``(condition, value)``."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END"


def all_matching_cases(cases: Iterable[tuple[str, str]]) -> str:
    """Build an array of the values of all matching ``(condition, value)`` pairs, in order."""
    parts = ", ".join(
        f"IF({condition}, array({value}), array())" for condition, value in cases
    )
    return f"concat({parts})"
