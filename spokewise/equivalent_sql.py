"""Reference DuckDB SQL equivalent to the Spark queries.

Each statement is stored in the `sql` directory next to its query and reads the input tables as
views of the same name. Tests compare the Spark results against these statements, which are also
useful for spot-checking a small extract.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# CTEs available to every statement, in dependency order: each may reference earlier ones.
SHARED_RELATIONS = (
    "valid_trips",
    "district_members",
    "decoded_lines",
    "folder_trips",
    "current_versions",
)


def has_equivalent_sql(name: str) -> bool:
    """Return whether the named query has a SQL equivalent."""
    return name in _SQL_FILES


def get_equivalent_sql(name: str) -> str:
    """Return the self-contained SQL statement for the named query."""
    return resolve_sql_dependencies(_read_sql_file(name))


def resolve_sql_dependencies(statement: str) -> str:
    """Replace each `${name}` with that SQL file's contents and prepend the required shared CTEs."""
    statement = re.sub(
        r"\$\{(\w+)\}", lambda match: _read_sql_file(match[1]), statement
    )
    ctes: list[str] = []
    for name in reversed(SHARED_RELATIONS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_sql_file(name)})")
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
