"""End-to-end analyses, reports and runnable jobs."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what query ``name`` returns (DuckDB dialect).

    These statements restate each analysis as a single SQL query over the
    cohort tables registered as views under their own names.  They are used to
    cross-check the Spark implementations on small data.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have a reference SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
