"""Reference DuckDB SQL that defines the expected output of jobs with exact results.

The statements are stored in the ``sql`` directories next to the jobs. They are written for clarity rather than
scale, and refer to the input tables by name.
"""

from pathlib import Path

_SQL_DIRS = [
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
]
_SHARED_CTES = "shared_tables"


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(_find_sql_files().keys() - {_SHARED_CTES})


def load_statement(job_name: str) -> str:
    """Return a job's SQL statement, prefixed with the shared CTEs."""
    files = _find_sql_files()
    return f"{files[_SHARED_CTES].read_text('utf-8')}SELECT * FROM (\n{files[job_name].read_text('utf-8')})"


def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for sql_dir in _SQL_DIRS for file in sql_dir.glob("*.sql")}
