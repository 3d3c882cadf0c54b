"""DuckDB reference queries that define the expected job results.

They run against views named after the input tables and share no code with the Spark jobs.
"""

from __future__ import annotations

from importlib.resources import files

from tablewright.plans.model import SHEETS
from tablewright.sources.sheets import Sheet

_SQL_DIR = files(__package__) / "sql"
_SHARED_SQL_NAME = "migrated_tables"
_HELPER_SQL_NAMES = {_SHARED_SQL_NAME, "delivered_lines", "imported_shop_lines"}


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have an exact SQL reference query."""
    return sorted(
        {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}
        - _HELPER_SQL_NAMES
    )


def build_expected_sql(job_name: str) -> str:
    """Build a self-contained statement from the shared CTEs and the job's reference query."""
    shared, query = (
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for name in (_SHARED_SQL_NAME, job_name)
    )
    statement = f"{shared}\nSELECT * FROM (\n{query})"
    input_ctes = ", ".join(
        f"{name} AS ({definition})"
        for name, definition in _build_derived_inputs(job_name).items()
    )
    return (
        f"WITH {input_ctes}\nSELECT * FROM ({statement})" if input_ctes else statement
    )


def _build_derived_inputs(job_name: str) -> dict[str, str]:
    """For a job that stages its own input, build CTEs that expose its imports under the staging table names."""
    match job_name:
        case "migrate_from_files" | "imported_shop_lines":
            return {
                sheet.table: build_expected_sql(f"import_{sheet.name}_csv")
                for sheet in SHEETS
            }
        case "merge_second_shop":
            return {"imported_shop_lines": build_expected_sql("imported_shop_lines")}
        case "migrate_delivery":
            staging_ctes = {sheet.table: _build_staging_sql(sheet) for sheet in SHEETS}
            return {
                "delivered_lines": build_expected_sql("delivered_lines")
            } | staging_ctes
    return {}


def _build_staging_sql(sheet: Sheet) -> str:
    select_list = ", ".join(f"cell['{column}'] AS {column}" for column in sheet.columns)
    return f"SELECT src_row, {select_list} FROM delivered_lines WHERE is_staged AND sheet = '{sheet.name}'"
