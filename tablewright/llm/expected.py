"""Independent DuckDB reference queries that define the expected output of some corpus jobs."""

from __future__ import annotations

from importlib.resources import files


def get_sql_by_job() -> dict[str, str]:
    """Return the reference query for each job expressible in SQL. Queries read views named after the input tables."""
    sql_dir = files(__package__) / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_dir.iterdir()
    }
