"""Reference SQL queries that define the expected output of the reports.

A report whose result can be specified exactly has a file ``sql/<function name>.sql`` in its package.
The SQL targets DuckDB and favours clarity over scalability; the tests compare each report against
it. It expects each table as a view of the same name, and may use the definitions in
``operators/sql/shared_definitions.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def spec_sql(report: Callable[..., object]) -> str | None:
    """Return the complete reference query for a report function, or None if it has none."""
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{report.__name__}.sql"
    return (
        with_shared_definitions(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_definitions(query: str) -> str:
    """Prepend the shared SQL definitions to `query`."""
    definitions_file = files("highstreet.operators") / "sql" / "shared_definitions.sql"
    return f"{definitions_file.read_text('utf-8')}SELECT * FROM (\n{query})"
