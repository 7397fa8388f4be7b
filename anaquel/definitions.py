"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

A definition references source tables by name. It may also reference other definitions by file
name; these are prepended as common table expressions (CTEs).
"""

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def get_sql_definition(name: str) -> str:
    """Return the named definition as a self-contained query."""
    return inline_dependencies(_load_definitions()[name])


def inline_dependencies(query: str) -> str:
    """Return ``query`` with its direct and transitive dependencies inlined as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION.findall(sql):
            if name in _load_definitions() and name not in dependencies:
                collect_dependencies(_load_definitions()[name])
                dependencies[name] = _load_definitions()[name]

    collect_dependencies(query)
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in {**dependencies, "result": query}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
