"""Read from and write to a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from haulwire.sources.storage import is_local, create_temp_folder

URL_SETTING = "spark.haulwire.jdbcUrl"
PAGE_SIZE = 100
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database accessed by up to ``connections`` concurrent tasks. ``options`` are passed to Spark's JDBC source."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.haulwire.jdbcUrl``.

        If unset, a local session falls back to an embedded in-memory Derby database. The setting is required on a
        cluster, where executors cannot reach an embedded database.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        if spark._jvm.System.getProperty("derby.stream.error.file") is None:
            log_path = urlsplit(create_temp_folder(spark, "derby")).path + "/derby.log"
            spark.sparkContext.setSystemProperty("derby.stream.error.file", log_path)
        return cls(spark, "jdbc:derby:memory:haulwire;create=true")

    def replace(self, df: DataFrame, table: str, page_size: int = PAGE_SIZE) -> None:
        """Recreate ``table`` with the schema of ``df`` and insert its rows in batches of ``page_size``.

        A task that is lost right after committing is retried and inserts duplicate rows, so the row count is
        validated and the load is retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(df, table, page_size)
            if (
                self._first(f"SELECT COUNT(*) AS loaded FROM {table}")[0]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"{table} did not hold exactly {expected_count} rows after {MAX_LOAD_ATTEMPTS} loads"
        )

    def append(self, df: DataFrame, table: str, page_size: int = PAGE_SIZE) -> None:
        """Append atomically using a staging table and a single INSERT. ``df`` must contain the table's columns."""
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        self.replace(
            df.select(self._reader().option("dbtable", table).load().columns),
            staging_table,
            page_size,
        )
        try:
            self._execute(f"INSERT INTO {table} SELECT * FROM {staging_table}")
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def read_table(self, table: str, split_by: str) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``split_by`` (quoted as the database requires)."""
        bounds_query = (
            f"SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {table}"
        )
        lower, upper = self._first(bounds_query)
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": lower or 0,
            "upperBound": upper or 0,
        }
        return (
            self._reader()
            .options(dbtable=table, numPartitions=self.connections, **partition_options)
            .load()
        )

    def read_query(self, query: str, split_by: str) -> DataFrame:
        """Push a query down to the database and read the result in parallel, as in :meth:`read_table`."""
        return self.read_table(f"({query}) selected", split_by)

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, fetchsize=10_000)
            .options(**self.options)
        )

    def _first(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()

    def _write(self, df: DataFrame, table: str, page_size: int) -> None:
        writer = df.write.options(**self.options).options(
            batchsize=page_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "overwrite")

    def _execute(self, statement: str) -> None:
        """Execute a statement that returns no rows. Spark's JDBC source has no API for this."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)
