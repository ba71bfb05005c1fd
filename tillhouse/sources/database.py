"""Read and write tables in a relational database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.checkpoints import materialize_with_metric
from tillhouse.functions.quoting import quote_name
from tillhouse.sources import catalog

MAX_LOAD_ATTEMPTS = 3


class Database(Protocol):
    """The interface that copy jobs use to read and write tables. ``table_names`` is a regex for valid table names."""

    table_names: str

    def read(self, table: str, *, split_by: str | None = None) -> DataFrame:
        """Read the committed rows of ``table``, in parallel by ranges of the integer column ``split_by`` if given."""

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table`` exactly once, creating the table from its schema if it does not exist."""

    def reload(self, df: DataFrame, table: str) -> None:
        """Replace all rows of ``table`` with ``df``, creating the table if it does not exist."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed over JDBC, with at most ``connections`` concurrent connections.

    ``properties`` holds the credentials, which are passed only to the connection and never appear in rows or
    messages. ``identifier_quote`` is the character the database uses to quote column names.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    timeout_seconds: int = 7200
    identifier_quote: str = '"'
    table_names: str = "[A-Za-z][A-Za-z0-9_]{0,99}"

    def _options(self, **overrides: Any) -> dict[str, Any]:
        return {
            **self.properties,
            "url": self.url,
            "queryTimeout": self.timeout_seconds,
            "isolationLevel": "READ_COMMITTED",
            "preferTimestampNTZ": True,
            "fetchsize": 10_000,
            "batchsize": 10_000,
            **overrides,
        }

    def _quoted(self, column: str) -> str:
        quote = self.identifier_quote
        return quote + column.replace(quote, quote * 2) + quote

    def _execute(self, sql: str) -> None:
        """Execute a SQL statement that Spark's JDBC reader and writer do not support."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            statement = connection.createStatement()
            statement.setQueryTimeout(self.timeout_seconds)
            statement.executeUpdate(sql)

    def _write(self, df: DataFrame, table: str) -> None:
        options = self._options(dbtable=table, numPartitions=self.connections)
        df.write.format("jdbc").options(**options).mode("append").save()

    def _ask(self, query: str) -> tuple:
        """Run ``query`` in the database and return its single result row."""
        return tuple(
            self.spark.read.format("jdbc")
            .options(**self._options(query=query))
            .load()
            .first()
        )

    def read(self, table: str, *, split_by: str | None = None) -> DataFrame:
        """Read the committed rows of ``table``, in parallel by ranges of the integer column ``split_by`` if given."""
        options = self._options(dbtable=table)
        if split_by:
            column = self._quoted(split_by)
            lower_bound, upper_bound = self._ask(
                f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
            )
            if lower_bound is not None:
                options.update(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return self.spark.read.format("jdbc").options(**options).load()

    def reload(self, df: DataFrame, table: str) -> None:
        """Replace all rows of ``table`` with ``df``, creating the table if needed. Readers may see a partial load.

        Each task commits independently, so a task that is retried after committing writes duplicate
        rows. The row count is therefore verified, and the load is retried on a mismatch.
        """
        materialized_df, expected_count = materialize_with_metric(df, count("*"))
        self._write(df.limit(0), table)
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._execute(f"DELETE FROM {table}")
            self._write(materialized_df, table)
            if self._ask(f"SELECT COUNT(*) AS loaded FROM {table}") == (
                expected_count,
            ):
                return
        raise RuntimeError(f"could not load exactly {expected_count} rows into {table}")

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table`` exactly once, creating the table from its schema if it does not exist.

        Tasks write to a staging table, which is then copied into ``table`` with a single INSERT statement.
        """
        staging_table = f"{table}_staging_{uuid.uuid4().hex[:8]}"
        columns = ", ".join(map(self._quoted, df.columns))
        for name in (table, staging_table):
            self._write(df.limit(0), name)
        try:
            self.reload(df, staging_table)
            self._execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")


@dataclass(frozen=True)
class CatalogDatabase:
    """A ``Database`` backed by a schema in the session catalog."""

    spark: SparkSession = field(repr=False)
    schema: str
    table_names: str = "[A-Za-z0-9_]+"

    def _name(self, table: str) -> str:
        return f"{self.schema}.{quote_name(table)}"

    def read(self, table: str, *, split_by: str | None = None) -> DataFrame:
        """Read ``table``. ``split_by`` is ignored because file splits already parallelize the read."""
        return self.spark.table(self._name(table))

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to the managed table ``table``, creating it if it does not exist."""
        catalog.save_table(df, self._name(table), mode="append")

    def reload(self, df: DataFrame, table: str) -> None:
        """Overwrite the managed table ``table`` with ``df``."""
        catalog.save_table(df, self._name(table))


def create_embedded_database(spark: SparkSession, folder: str) -> JdbcDatabase:
    """Create an embedded Derby database in the local ``folder``, running in the driver JVM without a server.

    Only that JVM can open the database, so it works only in local mode.
    """
    # Derby would otherwise write its log into the working directory.
    system_properties = spark.sparkContext._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcDatabase(spark, f"jdbc:derby:{folder};create=true")
