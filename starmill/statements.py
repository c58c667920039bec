"""Reference queries for the jobs, written in plain DuckDB SQL over the raw tables.

Each job that can be expressed in SQL has a file of the same name in the ``sql`` folder next to its module. For
approximate or fitted results, the folder provides an exact baseline to compare against. The queries favor clarity
over speed. They document the business rules, and the tests compare job output against them.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_statement(job: Callable) -> bool:
    return _sql_file_path(job, job.__name__).is_file()


def build_statement(job: Callable, name: str | None = None) -> str:
    """Build a single query from the shared views and the job's SQL, or the SQL file ``name`` in the same folder."""
    views = (
        files("starmill.plans").joinpath("sql", "shared_views.sql").read_text("utf-8")
    )
    return f"{views}\nSELECT * FROM (\n{read_statement(job, name)})"


def read_statement(job: Callable, name: str | None = None) -> str:
    """Read the SQL statement without the shared views, for jobs that do not need them."""
    return _sql_file_path(job, name or job.__name__).read_text("utf-8")


def _sql_file_path(job: Callable, name: str) -> Traversable:
    return files(job.__module__.rpartition(".")[0]).joinpath("sql", f"{name}.sql")
