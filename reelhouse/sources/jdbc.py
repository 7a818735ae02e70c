"""JDBC source and sink for the catalog, with parallel reads and writes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.schemas import CATALOG_TABLES, SCHEMAS, CREDIT_TYPES, TEXT_LIMITS
from reelhouse.scratch import is_local, new_scratch_path
from reelhouse.session import run_concurrently
from reelhouse.sources.tables import Catalog

URL_SETTING = "spark.reelhouse.jdbc.url"
JDBC_BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3


class DatabaseUnavailable(ConnectionError):
    """Raised when a database connection cannot be established."""


@dataclass(frozen=True)
class _Dialect:
    """Identifier quoting and unbounded and bounded text types for a SQL dialect."""

    quoted: str = '"{}"'
    text: str = "TEXT"
    bounded_text: str = "VARCHAR({})"
    units_per_character: int = 1


# Where lengths are measured in UTF-16 code units, a character such as an emoji takes two.
# Derby needs CLOB columns because Spark binds null strings as CLOBs.
_DIALECTS = {
    "derby": _Dialect(text="CLOB", bounded_text="CLOB({})", units_per_character=2),
    "sqlserver": _Dialect(
        text="NVARCHAR(MAX)", bounded_text="NVARCHAR({})", units_per_character=2
    ),
    "mysql": _Dialect(quoted="`{}`", text="LONGTEXT"),
    "mariadb": _Dialect(quoted="`{}`", text="LONGTEXT"),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` limits the concurrent connections per table.

    Each table has ``id`` as its primary key. ``strict`` tables also enforce the catalog's text
    length limits and a foreign key from credits to movies, so they accept only validated data.
    All table names start with ``prefix``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    strict: bool = False
    prefix: str = ""

    @classmethod
    def of_session(cls, spark: SparkSession, **options) -> Database:
        """Return the database configured by ``URL_SETTING``.

        If it is unset, a local session falls back to a new embedded Derby database (bundled with
        Spark). Derby runs in-process, so cluster executors would not be able to reach it.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url, **options)
        if not is_local(spark):
            raise DatabaseUnavailable(
                f"Set {URL_SETTING} to a database that executors can reach"
            )
        derby_dir = urlparse(new_scratch_path(spark, "derby")).path
        return cls(spark, f"jdbc:derby:{derby_dir};create=true", **options)

    def create_tables(self) -> None:
        """Create any missing tables. Raises ``DatabaseUnavailable`` if the connection fails."""
        with self._statement() as statement:
            for name in CATALOG_TABLES:
                try:
                    statement.execute(f"SELECT 1 FROM {self.prefix}{name} WHERE 1 = 0")
                except (Py4JError, PySparkException):
                    statement.execute(self._definition(name))

    def write_catalog(self, catalog: Catalog) -> None:
        """Overwrite the three catalog tables, creating them first if needed.

        Existing table definitions are preserved, including foreign keys, so credits are cleared
        before movies and loaded after them.
        """
        self.create_tables()
        for name in reversed(CATALOG_TABLES):
            self._empty(name)
        self._load("movies", catalog.movies)
        loads = {
            credit_type: partial(
                self._load, credit_type.table, catalog.credits(credit_type)
            )
            for credit_type in CREDIT_TYPES
        }
        run_concurrently(self.spark, loads)

    def read_catalog(self) -> Catalog:
        scans = {name: partial(self._scan, name) for name in CATALOG_TABLES}
        return Catalog(*run_concurrently(self.spark, scans).values())

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS.get(self.url.split(":")[1], _Dialect())

    def _definition(self, name: str) -> str:
        dialect = self._dialect
        quote = self._dialect.quoted.format
        clauses = []
        for column in StructType.fromDDL(SCHEMAS[name]):
            if column.name in TEXT_LIMITS:
                max_length = TEXT_LIMITS[column.name] * dialect.units_per_character
                sql_type = (
                    dialect.bounded_text.format(max_length)
                    if self.strict
                    else dialect.text
                )
            else:
                sql_type = (
                    "DOUBLE PRECISION"
                    if column.dataType.typeName() == "double"
                    else "BIGINT"
                )
            constraint = " NOT NULL PRIMARY KEY" if column.name == "id" else ""
            clauses.append(f"{quote(column.name)} {sql_type}{constraint}")
        if self.strict and name != "movies":
            parent_key = f"{self.prefix}movies ({quote('id')})"
            clauses.append(f"FOREIGN KEY ({quote('movie_id')}) REFERENCES {parent_key}")
        return f"CREATE TABLE {self.prefix}{name} ({', '.join(clauses)})"

    def _empty(self, name: str) -> None:
        """Delete all rows. TRUNCATE is faster, but fails on a table referenced by a foreign key."""
        command = "DELETE FROM" if name == "movies" else "TRUNCATE TABLE"
        with self._statement() as statement:
            statement.execute(f"{command} {self.prefix}{name}")

    def _load(self, name: str, df: DataFrame) -> None:
        """Load rows into an empty table, with retries.

        A task that is lost just after committing is rerun and violates the primary key, so the
        table is cleared before each retry.
        """
        for _ in range(MAX_LOAD_ATTEMPTS - 1):
            with suppress(Py4JError, PySparkException):
                return self._write(name, df)
            self._empty(name)
        return self._write(name, df)

    def _write(self, name: str, df: DataFrame) -> None:
        writer = df.write.options(
            batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections
        )
        writer.jdbc(self.url, self.prefix + name, "append", dict(self.properties))

    def _scan(self, name: str) -> DataFrame:
        """Read a table partitioned by id range. Outer ranges are unbounded, so no row is missed."""
        id_col = self._dialect.quoted.format("id")
        name = self.prefix + name
        min_id, max_id = self._numbers(
            f"SELECT MIN({id_col}), MAX({id_col}) FROM {name}"
        )
        return self.spark.read.options(fetchsize=JDBC_BATCH_SIZE).jdbc(
            self.url,
            name,
            column="id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
            properties=dict(self.properties),
        )

    def _numbers(self, query: str) -> list[int]:
        """Run an aggregate query and return its single row as integers, with nulls as 0."""
        with self._statement() as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        connection_props = java.util.Properties()
        for name, value in self.properties.items():
            connection_props.setProperty(name, value)
        try:
            connection = java.sql.DriverManager.getConnection(
                self.url, connection_props
            )
        except (Py4JError, PySparkException) as error:
            scheme = ":".join(self.url.split(":")[:2])
            raise DatabaseUnavailable(
                f"Cannot connect to the {scheme} database"
            ) from error
        with closing(connection), closing(connection.createStatement()) as statement:
            yield statement
