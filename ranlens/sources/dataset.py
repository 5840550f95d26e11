"""Readers for a network's input tables, stored as sibling ``<name>.parquet`` files or folders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ranlens.sources.filesystem import HadoopPath

EVENT_TABLES = ("l_attach", "l_service_request", "l_dedicated_bearer_activate", "l_tau")

_EVENT_SCHEMA = (
    "row_key string, date_id string, hour_id string, tai string, mme_info string, "
    "result string, written_ms bigint"
)

# The columns the library reads. Explicit schemas avoid scanning Parquet footers on every read.
SCHEMAS = {
    "l_attach": _EVENT_SCHEMA,
    "l_service_request": f"{_EVENT_SCHEMA}, l_service_req_trigger string",
    "l_dedicated_bearer_activate": _EVENT_SCHEMA,
    "l_tau": _EVENT_SCHEMA,
    "event_puts": (
        "row_key string, event_name string, qualifier string, version_ms bigint, value_bytes binary"
    ),
    "mro_lines": "enb_id bigint, folder string, line string",
    "grid_info": (
        "id string, longitude_min string, longitude_max string, "
        "latitude_min string, latitude_max string"
    ),
    "site_lte": (
        "id bigint, ecgi string, pci int, earfcn int, longitude string, latitude string, tac string"
    ),
    "cell_antennas": "antenna_id bigint, ecgi string, azimuth int",
    "event_cells": "trace_id bigint, event_name string, row_key string, ecgi string",
}

# By default, a file stream ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Dataset:
    """Batch reader for the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def has(self, name: str) -> bool:
        return HadoopPath(self.spark, f"{self.folder}/{name}.parquet").exists()

    def event_rows(self, names: Sequence[str] = EVENT_TABLES) -> DataFrame:
        """Union the event tables, adding the uppercase table name as ``event_name``."""
        dfs = (
            self.table(name).withColumn("event_name", lit(name.upper()))
            for name in names
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )


@dataclass(frozen=True)
class StreamedDataset(Dataset):
    """Streaming reader for the tables in ``folder`` that picks up files as they arrive."""

    files_per_batch: int | None = None

    def table(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.options(maxFileAge=UNLIMITED_FILE_AGE, recursiveFileLookup=True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A literal path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
