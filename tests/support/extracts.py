"""Helpers for writing test rows as a Parquet extract."""

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmill.schema import REAL, SOURCES, TEXT, WHOLE, Columns
from starmill.sources.extract import stored_columns, table_name
from starmill.sources.landing import LANDING_COLUMNS, LANDING_TABLE

ARROW_TYPES = {TEXT: pa.string(), WHOLE: pa.int64(), REAL: pa.float64()}


def write_extract(
    output_dir: Path, files: Sequence[dict] = (), **rows_by_source: Sequence[dict]
) -> str:
    """Write all nine sources and the landing table. ``row_seq`` defaults to the row index and ``load_no`` to 1."""
    assert set(rows_by_source) <= set(SOURCES)
    for name, source in SOURCES.items():
        rows = [
            {"row_seq": row_seq, "load_no": 1, **row}
            for row_seq, row in enumerate(rows_by_source.get(name, ()))
        ]
        write_rows(output_dir / table_name(source), rows, stored_columns(source))
    write_rows(output_dir / LANDING_TABLE, files, LANDING_COLUMNS)
    return str(output_dir)


def write_rows(path: Path, rows: Sequence[dict], columns: Columns) -> None:
    assert all(set(row) <= set(columns) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, table)).to_pylist()
