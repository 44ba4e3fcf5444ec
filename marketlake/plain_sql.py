"""Reference implementations of the queries in plain DuckDB SQL.

The SQL favours clarity over speed, since it is a specification to read and test against. Each
query's SQL is in `sql/<name>.sql` in its package. A `-- uses: a, b` header includes the shared
definitions `domain/sql/a.sql` and `domain/sql/b.sql` as CTEs. Surrogate keys are omitted.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources


def has_sql(query: Callable) -> bool:
    return _get_sql_path(query).is_file()


def load_sql(query: Callable) -> str:
    """Load a query's SQL with its shared CTEs. It reads from views named after the extracts."""
    statement = _get_sql_path(query).read_text()
    definitions = _resolve_definitions(statement)
    if not definitions:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _get_sql_path(query: Callable):
    package = query.__module__.rpartition(".")[0]
    return resources.files(package) / "sql" / f"{query.__name__}.sql"


def _resolve_definitions(statement: str) -> dict[str, str]:
    """Recursively load the shared definitions a statement uses, in dependency order."""
    header = re.match(r"-- uses: (.+)", statement)
    definitions = {}
    for name in header.group(1).split(", ") if header else ():
        sql = (resources.files("marketlake.domain") / "sql" / f"{name}.sql").read_text()
        definitions |= {**_resolve_definitions(sql), name: sql}
    return definitions
