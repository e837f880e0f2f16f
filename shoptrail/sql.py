"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Most jobs have an adjacent ``.sql`` file that expresses the same logic as simply as possible, without regard to scale.
The files document the jobs, and the tests compare each job against its file. One file can reference another as a table.
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies resolved, ready to run against the input tables."""
    return prepend_ctes(_find_sql_files()[name].read_text(encoding="utf-8"))


def prepend_ctes(query: str) -> str:
    """Prepend the ``.sql`` files that ``query`` references as common table expressions."""
    views = _resolve_views(query)
    if not views:
        return query
    definitions = ",\n".join(
        f"{name} AS (\n{view_sql})" for name, view_sql in views.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _resolve_views(query: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if name in _find_sql_files() and name not in views:
            view_sql = _find_sql_files()[name].read_text(encoding="utf-8")
            views = views | _resolve_views(view_sql) | {name: view_sql}
    return views


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
