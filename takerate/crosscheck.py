"""Reference SQL for cross-checking query results against a second engine.

Each query's SQL is in ``sql/NAME.sql`` next to its module. The statements target DuckDB and read
views named after the tables. They work row by row and favour simplicity over scalability. Any of
them can use the shared CTEs in ``sql/typed_tables.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

COMMON_CTES_PATH = Path(__file__).parent / "sql" / "typed_tables.sql"


def get_query_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_common_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    common_ctes = COMMON_CTES_PATH.read_text(encoding="utf-8").rstrip()
    if statement.startswith("WITH "):
        return f"{common_ctes},\n{statement.removeprefix('WITH ')}"
    return f"{common_ctes}\n{statement}"
