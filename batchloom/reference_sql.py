"""Reference SQL for the queries, in DuckDB's dialect.

Each ``plans/sql/<query>.sql`` file states what one query returns over the
tables registered as views under their names. The tests run them with
DuckDB and compare the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Query name to SQL text, for every reference SQL file."""
    folder = resources.files("batchloom.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
