"""Reference SQL queries that the tests run in DuckDB to verify each job's output.

A job's query is stored in ``sql/<job>.sql`` next to its module. It may reference the views in
``plans/sql/views`` by name; the ones it depends on are prepended as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent / "plans" / "sql" / "views"


def get_job_sql(job: Callable) -> str | None:
    """Return a self-contained query over the input tables, or None if the job has no SQL version."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_views(path.read_text(encoding="utf-8")) if path.exists() else None


def with_views(query: str) -> str:
    """Return the query with the views it depends on prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Recursively collect the SQL of the views that a query references, in dependency order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        path = _VIEWS_DIR / f"{name}.sql"
        if path.exists():
            sql = path.read_text(encoding="utf-8")
            views |= {**_resolve_view_dependencies(sql), name: sql}
    return views
