"""Reference SQL definitions of the query results.

Each package stores them in its ``sql`` folder, in DuckDB's dialect, over views named after the input tables.
They are written for clarity rather than scale, and the tests compare the Spark output against them. A file
declares its dependencies in a ``-- uses:`` line, where ``a as b`` substitutes ``a`` for the table ``b``.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*/sql/*.sql"))


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL query for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"No SQL definition is named {name!r}")
    sql = path.read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            source, _, alias = dependency.strip().partition(" as ")
            ctes.update(_resolve_ctes(source))
            if alias:
                ctes[alias] = f"SELECT * FROM {source}\n"
    return {**ctes, name: sql}
