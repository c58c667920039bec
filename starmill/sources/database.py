"""Load tables into a relational database over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from starmill.operators.frames import conform_to_schema
from starmill.schema import TEXT, Columns, Table
from starmill.session import MissingSetting, is_local_mode
from starmill.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.starmill.jdbc."
BATCH_ROWS = 5000
DEFAULT_CONNECTIONS = 8
MAX_ATTEMPTS = 3

# Some databases cannot compare values of Spark's default JDBC type for strings.
KEY_TEXT_TYPE = "VARCHAR(255)"


class RowCountMismatchError(RuntimeError):
    """Raised when a table's row count differs from the number of rows written."""


@dataclass(frozen=True)
class Database:
    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    """Spark JDBC options: ``url`` and, optionally, ``user``, ``password``, ``numPartitions`` and others."""

    @classmethod
    def from_settings(
        cls, spark: SparkSession, or_in_memory: bool = True
    ) -> "Database":
        """Create a ``Database`` from the session's ``spark.starmill.jdbc.*`` settings.

        Without a URL, a local session can fall back to a new in-memory Derby database, visible only to its own process.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            if not (or_in_memory and is_local_mode(spark)):
                raise MissingSetting(
                    f"Set {SETTINGS_PREFIX}url to a database that every executor can reach"
                )
            spark._jvm.System.setProperty(
                "derby.stream.error.file", scratch_folder(spark, "derby-log")
            )
            options["url"] = f"jdbc:derby:memory:starmill{uuid.uuid4().hex};create=true"
        return cls(spark, options)

    def append(self, table: str, df: DataFrame, columns: Columns) -> int:
        """Append rows atomically, matching columns by name and creating the table if it does not exist."""
        with self._sent(table, df, columns) as staging_table:
            inserted_count = self._execute(
                self._insertion(table, staging_table, columns)
            )
        log.info("%d rows appended to %s", inserted_count, table)
        return inserted_count

    def merge(self, tables: Mapping[Table, DataFrame], replace: bool = False) -> None:
        """Upsert rows by key into all tables in a single transaction. The operation is idempotent.

        With ``replace``, all other existing rows are deleted as well.
        """
        statements = []
        with ExitStack() as stack:
            for table, df in tables.items():
                staging_table = stack.enter_context(
                    self._sent(table.name, df, table.columns, table.key)
                )
                key_match = " AND ".join(
                    f"{staging_table}.{name} = {table.name}.{name}"
                    for name in self._quoted(table.key)
                )
                where_clause = (
                    ""
                    if replace
                    else f" WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {key_match})"
                )
                statements.append(f"DELETE FROM {table.name}{where_clause}")
                statements.append(
                    self._insertion(table.name, staging_table, table.columns)
                )
            self._execute(*statements)

    def read(self, table: str, split: tuple[str, int, int] | None = None) -> DataFrame:
        """Read a whole table. For parallel reads, ``split`` gives a numeric partition column and approximate bounds."""
        reader = self._reader().option("dbtable", table)
        if split:
            column, lower_bound, upper_bound = split
            reader = reader.options(
                partitionColumn=column, lowerBound=lower_bound, upperBound=upper_bound
            )
        return reader.load()

    def count(self, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        return int(
            self._reader()
            .option("query", f"SELECT count(*) AS stored FROM {table}")
            .load()
            .first()[0]
        )

    @contextmanager
    def _sent(
        self, table: str, df: DataFrame, columns: Columns, key: Sequence[str] = ()
    ) -> Iterator[str]:
        """Load ``df`` into a staging table for ``table``, yield the staging table's name and drop it on exit.

        Executors never write to the target table, because losing one just after it commits would duplicate its rows.
        """
        df = materialize(conform_to_schema(df, columns), "outgoing")
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        key_types = ", ".join(
            f"{name} {KEY_TEXT_TYPE}" for name in key if columns[name] == TEXT
        )
        ddl_database = (
            Database(self.spark, {**self.options, "createTableColumnTypes": key_types})
            if key_types
            else self
        )
        ddl_database._write(df.limit(0), table, "append")
        ddl_database._write(df.limit(0), staging_table, "errorifexists")
        try:
            self._fill(staging_table, df, df.count())
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _insertion(self, table: str, staging_table: str, columns: Columns) -> str:
        column_list = ", ".join(self._quoted(list(columns)))
        return f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"

    def _quoted(self, names: Sequence[str]) -> list[str]:
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.options["url"])
        return [dialect.quoteIdentifier(name) for name in names]

    def _fill(self, table: str, df: DataFrame, expected_count: int) -> None:
        for _ in range(MAX_ATTEMPTS):
            self._write(df, table, "append")
            if (actual_count := self.count(table)) == expected_count:
                return
            log.warning(
                "%s holds %d rows where %d were sent",
                table,
                actual_count,
                expected_count,
            )
            self._execute(f"DELETE FROM {table}")
        raise RowCountMismatchError(
            f"{table} did not take exactly {expected_count} rows in {MAX_ATTEMPTS} attempts"
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **{"numPartitions": DEFAULT_CONNECTIONS, **self.options}
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        options = {
            "numPartitions": DEFAULT_CONNECTIONS,
            "batchsize": BATCH_ROWS,
            **self.options,
            "dbtable": table,
        }
        df.write.format("jdbc").options(**options).mode(mode).save()

    def _execute(self, *statements: str) -> int:
        """Execute statements in a single transaction and return the number of rows affected by the last one."""
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            if name != "url":
                properties.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            update_counts = [
                connection.createStatement().executeLargeUpdate(statement)
                for statement in statements
            ]
            connection.commit()
            return update_counts[-1]
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()
