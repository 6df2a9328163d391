"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in ``sql/<name>.sql``. They express a result as directly as possible,
without regard for scalability, and the tests validate the Spark code against them. A definition
declares its dependencies in a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a definition as a single SQL statement over the input tables."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_sql(name)})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql(name)), name)
    ]


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
