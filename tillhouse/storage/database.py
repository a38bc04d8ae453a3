"""Relational database access over JDBC. Executors read and write the rows; the driver only issues SQL statements."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillhouse.session import is_local_mode

URL_SETTING = "spark.tillhouse.jdbc.url"

# Standard SQL equivalents of non-standard Spark type names, followed by overrides per JDBC dialect.
_SQL_TYPES = {
    "string": "CLOB",
    "binary": "BLOB",
    "tinyint": "SMALLINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}
_DIALECT_TYPE_OVERRIDES = {"postgresql": {"string": "TEXT", "binary": "BYTEA"}}


@dataclass(frozen=True)
class Database:
    """A JDBC target. ``max_connections`` limits how many tasks write to one table concurrently.

    All tables are in ``schema``, which must exist, or in the connection's default schema if none is given.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    schema: str | None = None

    def qualified(self, table: str) -> str:
        """Return the quoted table name, qualified with the schema if one is set."""
        return (
            f"{quote_identifiers(self.schema)}.{quote_identifiers(table)}"
            if self.schema
            else quote_identifiers(table)
        )

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table with one partition per predicate."""
        properties = {**self.properties, "preferTimestampNTZ": "true"}
        return self.spark.read.jdbc(
            self.url,
            self.qualified(table),
            predicates=predicates,
            properties=properties,
        )

    def insert(self, rows: DataFrame, table: str) -> None:
        """Append rows from the executors. A retried task may insert duplicates."""
        properties = {**self.properties, "numPartitions": str(self.max_connections)}
        rows.write.jdbc(self.url, self.qualified(table), "append", properties)

    def ensure_table(
        self, table: str, digest_columns: Sequence[str], schema: StructType
    ) -> None:
        """Create the table with ``digest_columns`` as its primary key, or add missing columns if it exists."""
        existing_columns = self.column_names(table)
        new_column_defs = [
            self._define(column)
            for column in schema
            if column.name not in {*existing_columns, *digest_columns}
        ]
        if existing_columns:
            self.execute(
                [
                    f"ALTER TABLE {self.qualified(table)} ADD COLUMN {column_def}"
                    for column_def in new_column_defs
                ]
            )
        else:
            key_column_defs = [
                f"{quote_identifiers(name)} CHAR(64) NOT NULL"
                for name in digest_columns
            ]
            table_def = ", ".join(
                [
                    *key_column_defs,
                    *new_column_defs,
                    f"PRIMARY KEY ({quote_identifiers(*digest_columns)})",
                ]
            )
            self.execute([f"CREATE TABLE {self.qualified(table)} ({table_def})"])

    def column_names(self, table: str) -> list[str]:
        """Return the table's column names, or an empty list if it does not exist."""
        names = []
        with self._connection() as connection:
            schema = self.schema or connection.getSchema()
            result_set = connection.getMetaData().getColumns(None, schema, table, None)
            while result_set.next():
                if (
                    result_set.getString("TABLE_SCHEM"),
                    result_set.getString("TABLE_NAME"),
                ) == (schema, table):
                    names.append(result_set.getString("COLUMN_NAME"))
        return names

    def execute(self, statements: Sequence[str]) -> None:
        """Run the statements in one transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            for statement in statements:
                jdbc_statement.execute(statement)
            connection.commit()

    def fetch_number(self, query: str) -> int | None:
        """Return the first column of the query's first row as an integer, or ``None`` if there are no rows."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            return result_set.getLong(1) if result_set.next() else None

    def _define(self, column: StructField) -> str:
        sql_types = {
            **_SQL_TYPES,
            **_DIALECT_TYPE_OVERRIDES.get(self.url.split(":")[1], {}),
        }
        spark_type = column.dataType.simpleString()
        return f"{quote_identifiers(column.name)} {sql_types.get(spark_type, spark_type.upper())}"

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.tillhouse.jdbc.url``.

    A local-mode session without that setting gets an in-memory Derby database for the duration of the
    block. No other process can access it, so it is only suitable for trying out the mirror.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    java = spark._jvm.java
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def quote_identifiers(*names: str) -> str:
    """Quote the names as standard SQL identifiers and join them with commas."""
    return ", ".join('"' + name.replace('"', '""') + '"' for name in names)
