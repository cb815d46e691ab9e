"""DuckDB reference queries that define the expected output of the Spark jobs in tests.

Each file in ``sql`` is one query over the archive's tables and the views in ``sql/shared_views.sql``.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_NAME = "shared_views"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}
        - {_SHARED_VIEWS_NAME}
    )


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def with_shared_views(query: str) -> str:
    """Prepend the shared views as CTEs to make the query self-contained."""
    return f"WITH {_read_sql_file(_SHARED_VIEWS_NAME)}\nSELECT * FROM (\n{query})"


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query, including the shared views."""
    return with_shared_views(_read_sql_file(job_name))
