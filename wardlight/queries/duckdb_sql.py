"""Independent DuckDB reference SQL for validating query results on sample data."""

from collections.abc import Callable
from importlib.resources import files

_SQL = files("wardlight.queries") / "sql"
_SELECT_LISTS = ("measures", "volumes", "source_columns")


def _text(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text("utf-8")


def prepend_definitions(body: str) -> str:
    """Prepend the shared definitions to `body` to form a self-contained SQL statement.

    The body can reference the tables in `definitions.sql` and use placeholders for shared select
    lists. For example, `{measures}` expands to the contents of `measures.sql`.
    """
    statement = f"{_text('definitions')}\nSELECT * FROM (\n{body}\n)"
    for name in _SELECT_LISTS:
        statement = statement.replace(f"{{{name}}}", f"\n{_text(name)}")
    return statement


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, if any. It expects views named after the input tables."""
    name = f"{query.__module__.rpartition('.')[2]}/{query.__name__}"
    return (
        prepend_definitions(_text(name)) if (_SQL / f"{name}.sql").is_file() else None
    )
