"""Reference DuckDB SQL for each job's expected output with default arguments.

The statements read the input tables as views of the same names. They are written for clarity rather
than scale, and the tests compare job output against their results.

A file declares its dependencies in a ``-- uses:`` line. A step named ``origin_<step>`` is a
template for rows of any origin and is referenced as ``feed_<step>``, ``fetch_<step>`` or
``direct_<step>``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a self-contained statement for job or step ``name``, with its dependencies as CTEs."""
    sql_by_step: dict[str, str] = {}

    def resolve_step(step: str) -> None:
        if step not in sql_by_step:
            sql = _load_sql(step)
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    resolve_step(dependency)
            sql_by_step[step] = sql

    resolve_step(name)
    body = sql_by_step.pop(name)
    ctes = ",\n".join(
        f'"{step}" AS MATERIALIZED (\n{sql})' for step, sql in sql_by_step.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if sql_by_step else body


def _load_sql(name: str) -> str:
    sql_dir = files(__name__)
    for path in (sql_dir / f"{name}.sql", sql_dir / "steps" / f"{name}.sql"):
        if path.is_file():
            return path.read_text("utf-8")
    origin, _, step = name.partition("_")
    template = (sql_dir / "steps" / f"origin_{step}.sql").read_text("utf-8")
    return template.replace("origin_", f"{origin}_")
