"""DuckDB SQL reference implementations of the queries: concise, and an independent check on the Spark plans.

Each package keeps its statements in ``sql/<name>.sql``. A statement may select from the exported tables and from
other statements by name. ``$name`` inlines another statement's SQL, so it can run over a redefined input.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import Template


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def plain_sql(name: str) -> str:
    """Return the named statement, ready to run against views of the exported tables."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    dependencies: dict[str, str] = {}

    def resolve(statement: str) -> str:
        statement = Template(statement).safe_substitute(_load_statements())
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement, re.IGNORECASE):
            if name in _load_statements() and name not in dependencies:
                dependencies[name] = resolve(_load_statements()[name])
        return statement

    query = resolve(query)
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
