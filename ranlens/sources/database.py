"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranlens.concurrency import run_concurrently
from ranlens.session import is_local
from ranlens.workspace import materialize_measuring

log = logging.getLogger(__name__)

BATCH_SIZE = 1000

# Credentials are read from the <prefix>_USER and <prefix>_PASSWORD environment variables.
RESULTS_DB_ENV_PREFIX = "RANLENS_DB"
SITES_DB_ENV_PREFIX = "RANLENS_SITE_DB"

_MAX_WRITE_ATTEMPTS = 3
_SQLSTATE_DATABASE_DROPPED = "08006"


class RowCountMismatchError(RuntimeError):
    """A table's row count did not match its source DataFrame on any write attempt."""


@dataclass(frozen=True)
class IdRanges:
    """Equal ranges of a numeric column for parallel reads. The first and last are open-ended."""

    column: str = "id"
    lower: int = 1
    upper: int = 200_000
    count: int = 100


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties.

    Tables overwritten together share the ``connections`` limit. Their rows are materialized first,
    so the limit does not reduce compute parallelism and no transaction stays open while computing.
    Writes use staging tables, so the user needs privileges to create, rename and drop tables.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @classmethod
    def from_environment(
        cls,
        url: str,
        driver: str | None = None,
        env_prefix: str = RESULTS_DB_ENV_PREFIX,
    ) -> Database:
        """Use the credentials in ``<env_prefix>_USER`` and ``<env_prefix>_PASSWORD``, if set.

        The JVM does not discover a JDBC driver supplied via ``--jars`` unless ``driver`` names it.
        """
        user = os.getenv(f"{env_prefix}_USER")
        password = os.getenv(f"{env_prefix}_PASSWORD")
        properties = {"driver": driver, "user": user, "password": password}
        return cls(
            url,
            {name: value for name, value in properties.items() if value is not None},
        )

    def read(
        self, spark: SparkSession, table: str, ranges: IdRanges | None = None
    ) -> DataFrame:
        reader = spark.read.format("jdbc").options(
            **self._options(table), fetchsize=BATCH_SIZE
        )
        if ranges:
            reader = reader.options(
                partitionColumn=ranges.column,
                lowerBound=ranges.lower,
                upperBound=ranges.upper,
                numPartitions=ranges.count,
            )
        return reader.load()

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Overwrite a single table. See :meth:`overwrite_all`."""
        self.overwrite_all({table: df})

    def overwrite_all(
        self, tables: Mapping[str, DataFrame], stored: Collection[str] = ()
    ) -> None:
        """Overwrite tables and their schemas. Readers see the old tables until all are loaded.

        Tables named in ``stored`` are already backed by files and are not materialized again.
        """
        spark = next(iter(tables.values())).sparkSession
        with self._staged(spark, tables, stored) as staging:
            backups = {
                table: _temp_table_name(table)
                for table in tables
                if self._columns(spark, table)
            }
            swap_sql = self._renaming(
                backups | {staging[table]: table for table in tables}
            )
            self.execute(
                spark,
                *swap_sql,
                *(f"DROP TABLE {backup}" for backup in backups.values()),
            )
            staging.clear()

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows atomically and exactly once, creating the table if it does not exist."""
        spark = df.sparkSession
        with self._staged(spark, {table: df}) as staging:
            if target_cols := self._columns(spark, table):
                staging_cols = self._columns(spark, staging[table])
                insert_list = ", ".join(target_cols[c] for c in staging_cols)
                select_list = ", ".join(staging_cols.values())
                insert_sql = f"INSERT INTO {table} ({insert_list}) SELECT {select_list} FROM {staging[table]}"
                self.execute(spark, insert_sql)
            else:
                self.execute(spark, *self._renaming({staging[table]: table}))
                staging.clear()

    def write(self, df: DataFrame, table: str, mode: str, connections: int = 1) -> None:
        """Write directly with Spark's batched JDBC writer. A retried task may write duplicates."""
        writer = df.write.format("jdbc").mode(mode).options(**self._options(table))
        writer.options(batchsize=BATCH_SIZE, numPartitions=connections).save()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in the database's SQL dialect as a single transaction."""
        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _staged(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        stored: Collection[str] = (),
    ) -> Iterator[dict[str, str]]:
        """Load each DataFrame into a staging table and yield a mapping of target to staging names.
        Staging tables still in the mapping on exit are dropped.

        Each task writes in one transaction, so a failed task leaves no rows. However, a task whose
        executor is lost just after the commit is retried and writes duplicates. Each table's row
        count is therefore validated, and the table is reloaded on a mismatch.
        """
        staging = {table: _temp_table_name(table) for table in tables}
        connections = max(1, self.connections // len(tables))

        def load_table(table: str, df: DataFrame) -> None:
            if table in stored:
                expected_count = df.count()
            else:
                df, metrics = materialize_measuring(df, size=F.count("*"))
                expected_count = metrics["size"]
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self.write(df, staging[table], "append", connections)
                if (
                    actual_count := self._count(spark, staging[table])
                ) == expected_count:
                    return
                log.warning(
                    "%s holds %d rows instead of %d",
                    staging[table],
                    actual_count,
                    expected_count,
                )
                self.execute(spark, f"DELETE FROM {staging[table]}")
            raise RowCountMismatchError(
                f"Loading {table} went wrong {_MAX_WRITE_ATTEMPTS} times"
            )

        try:
            if len(tables) > 1:
                # Some databases deadlock if one table is created while another is being loaded.
                for table, df in tables.items():
                    self.write(df.limit(0), staging[table], "errorifexists")
            run_concurrently(
                spark, *(partial(load_table, *item) for item in tables.items())
            )
            yield staging
        finally:
            tables_to_drop = [
                name for name in staging.values() if self._columns(spark, name)
            ]
            self.execute(spark, *(f"DROP TABLE {name}" for name in tables_to_drop))

    def _renaming(self, renames: Mapping[str, str]) -> list[str]:
        """Build the dialect-specific statements to rename tables.

        MySQL implicitly commits each DDL statement, but can rename several tables in one.
        """
        dialect = self.url.split(":")[1]
        if dialect in ("mysql", "mariadb"):
            return [
                "RENAME TABLE "
                + ", ".join(f"{old} TO {new}" for old, new in renames.items())
            ]
        uses_rename_table = dialect in ("derby", "db2")
        template = (
            "RENAME TABLE {} TO {}"
            if uses_rename_table
            else "ALTER TABLE {} RENAME TO {}"
        )
        return [
            template.format(old, new.rpartition(".")[2]) for old, new in renames.items()
        ]

    def _columns(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Map lowercase column names to quoted identifiers. Empty if the table does not exist."""
        with self._connect(spark) as connection, suppress(Py4JJavaError):
            quote = connection.getMetaData().getIdentifierQuoteString()
            result = connection.createStatement().executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            )
            metadata = result.getMetaData()
            names = (
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            )
            return {name.lower(): f"{quote}{name}{quote}" for name in names}
        return {}

    def _count(self, spark: SparkSession, table: str) -> int:
        with self._connect(spark) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT count(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def _connect(self, spark: SparkSession) -> closing[JavaObject]:
        jvm = spark.sparkContext._jvm
        if jdbc_class := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                jdbc_class
            )
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            if name != "driver":
                properties.setProperty(name, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))

    def _options(self, table: str) -> dict[str, str]:
        return {**self.properties, "url": self.url, "dbtable": table}


def _temp_table_name(table: str) -> str:
    return f"{table}_{uuid.uuid4().hex[:8]}"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit.

    The database runs in the driver process, so cluster executors cannot access it.
    """
    if not is_local(spark):
        raise RuntimeError(
            "An embedded database needs a local session; give a JDBC address."
        )
    connect = spark.sparkContext._jvm.java.sql.DriverManager.getConnection
    url = f"jdbc:derby:memory:ranlens_{uuid.uuid4().hex}"
    connect(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports a successful drop by raising an exception.
            if exc.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise
