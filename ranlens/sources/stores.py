"""Table storage backends for production jobs: a database or a Parquet directory."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ranlens.concurrency import run_concurrently
from ranlens.session import is_local
from ranlens.sources.database import (
    RESULTS_DB_ENV_PREFIX,
    Database,
    IdRanges,
    embedded_database,
)
from ranlens.workspace import new_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableFolder:
    """Tables stored as ``<folder>/<name>.parquet``, for results too large for a database."""

    folder: str

    def read(
        self, spark: SparkSession, table: str, ranges: IdRanges | None = None
    ) -> DataFrame:
        """Read a table. ``ranges`` is ignored because Spark splits Parquet files automatically."""
        return spark.read.parquet(self._path(table))

    def overwrite(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self._path(table))

    def overwrite_all(
        self, tables: Mapping[str, DataFrame], stored: Collection[str] = ()
    ) -> None:
        """Overwrite the tables concurrently and independently. ``stored`` is ignored."""
        writes = (partial(self.overwrite, df, table) for table, df in tables.items())
        run_concurrently(next(iter(tables.values())).sparkSession, *writes)

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


Store = Database | TableFolder


def open_store(
    location: str, driver: str | None = None, env_prefix: str = RESULTS_DB_ENV_PREFIX
) -> Store:
    """Return a ``Database`` for a ``jdbc:`` URL, or a ``TableFolder`` for any other location."""
    if location.startswith("jdbc:"):
        return Database.from_environment(location, driver, env_prefix)
    return TableFolder(location)


@contextmanager
def trial_store(spark: SparkSession) -> Iterator[Store]:
    """Yield an empty store for a trial run: an embedded database, or a shared folder on a cluster.

    Read any results you need before exiting the context.
    """
    if is_local(spark):
        with embedded_database(spark) as database:
            yield database
    else:
        log.warning(
            "Executors cannot reach an embedded database; this trial writes Parquet."
        )
        yield TableFolder(new_folder(spark, "trial"))
