"""Reference SQL for cross-checking query results with DuckDB.

Each statement is stored in the `sql` directory next to its query. A statement may select from other statements by
declaring them as dependencies in a `-- uses: first, second` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def get_spec_sql(name: str) -> str:
    """Return the named statement with its dependencies expanded. It expects views named after the input tables."""
    return expand_dependencies(_load_statements()[name])


def expand_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of `statement` as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_statements()[name]), name)
    ]
