"""Helpers for running SQL against a stored extract and comparing tables regardless of row order."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.statements import build_statement


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return conn.sql(statement).to_arrow_table()


def run_job_statement(job: Callable, statement_name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL statement stored alongside a job and return its sorted rows."""
    return sorted_rows(run_sql(build_statement(job, statement_name), data_dir))


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted row tuples, nulls first. Float columns are compared last so rounding errors cannot reorder rows."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows should be {expected.num_rows}"


def _columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
