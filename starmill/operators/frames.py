"""Helpers for creating, reshaping and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.schema import Columns, to_ddl


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast columns by name to match a schema, filling missing columns with null and dropping extras."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({f'`{name}`' if name in existing_cols else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With ``fill_missing``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as a leading ``label_col``. Missing columns are filled with null."""
    return union_all(
        (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()),
        fill_missing=True,
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    values: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and ``values`` entry, with ``id_cols``, ``name_col`` and ``value_col``."""
    stack_args = (
        arg for label, column in values.items() for arg in (F.lit(label), column)
    )
    return df.select(
        *id_cols, F.stack(F.lit(len(values)), *stack_args).alias(name_col, value_col)
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return conform_to_schema(spark.range(0), columns).limit(0)


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame, e.g. of audit counts, that Spark can read without starting Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    record_dicts = [dict(zip(columns, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single Spark job."""
    counts = (
        union_labelled({name: df.select() for name, df in dfs.items()}, "name")
        .groupBy("name")
        .count()
    )
    return dict.fromkeys(dfs, 0) | dict(counts.collect())
