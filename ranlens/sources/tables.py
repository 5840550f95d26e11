"""Read and write published Parquet tables."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence, Set
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit
from pyspark.sql.types import StructType

from ranlens.sources.filesystem import HadoopPath

# Part files from the same write share a UUID in their names.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path`` with ``schema``, or return an empty DataFrame if it is missing."""
    if not HadoopPath(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in schema.toNullable()
    )
    return spark.range(0).select(*nulls).limit(0)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table that is updated a few partitions at a time.

    Updating part of a partition requires rewriting it, and a crash mid-rewrite would lose the
    unchanged rows. New content is therefore written to a write-ahead journal next to the data,
    and each update first replays any interrupted one.

    Partition values must be simple and non-null, such as dates and numbers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema)

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing any others."""
        paths = (f"{self.path}/{partition}" for partition in sorted(partitions))
        if not (
            existing_paths := [
                path for path in paths if HadoopPath(self.spark, path).exists()
            ]
        ):
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(self.schema.names)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partition paths of ``df``. The result is no larger than a table listing."""
        segments = (expr(f"concat('{name}=', {name})") for name in self.partition_by)
        partitions_df = (
            df.select(*self.partition_by).distinct().select(concat_ws("/", *segments))
        )
        return {partition for (partition,) in partitions_df.collect()}

    def stored_partitions(self) -> dict[str, list[str]]:
        """Map each existing partition path to its partition values, as strings."""
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        paths = HadoopPath(self.spark, f"{self.path}/{pattern}").matches()
        specs = (path.split("/")[-len(self.partition_by) :] for path in paths)
        return {
            "/".join(spec): [segment.split("=")[1] for segment in spec]
            for spec in specs
        }

    def is_empty(self) -> bool:
        """Return True if no partition has been written yet."""
        return not HadoopPath(
            self.spark, f"{self.path}/{self.partition_by[0]}=*"
        ).has_matches()

    def replace_partitions(
        self, df: DataFrame, also_those_of: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Partitions present only in ``also_those_of`` are truncated. Retrying does not depend on
        existing data, so this bypasses the journal.
        """
        self.recover()
        to_truncate = set()
        if also_those_of is not None and not self.is_empty():
            to_truncate = self.partitions_of(also_those_of) - self.partitions_of(df)
        self._write(df, to_truncate)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files. A crash may leave a partial append.

        The files are staged first, because Spark's append mode would also commit any task output
        left behind by a killed append.
        """
        writer = self._sized(df).write.mode("overwrite").partitionBy(*self.partition_by)
        writer.option("partitionOverwriteMode", "static").parquet(self._incoming_path)
        depth = len(self.partition_by)
        for file in HadoopPath(
            self.spark, f"{self._incoming_path}/{'*/' * depth}part-*"
        ).matches():
            relative_path = "/".join(file.split("/")[-1 - depth :])
            HadoopPath(self.spark, f"{self.path}/{relative_path}").take_over(file)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df``, matching existing rows on the partition columns and ``key_cols``."""
        self.recover()
        if not self.is_empty():
            df = self._staged(df)
            join_keys = list(dict.fromkeys([*self.partition_by, *key_cols]))
            existing_df = self.read_partitions(self.partitions_of(df))
            # Use a sort-merge join: staged file size is a poor estimate of broadcast memory usage.
            df = existing_df.join(df.hint("merge"), join_keys, "left_anti").unionByName(
                df
            )
        self._commit(df)

    def rewrite(
        self, partitions: Set[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically rewrite the given partitions by applying ``transform`` to their rows.

        The output may also include rows for partitions that do not exist yet.
        """
        self.recover()
        self._commit(transform(self.read_partitions(partitions)), partitions)

    def compact(self, partitions: Iterable[str], max_writes: int) -> None:
        """Compact any of ``partitions`` that contain files from more than ``max_writes`` writes."""

        def count_writes(partition: str) -> int:
            files = HadoopPath(self.spark, f"{self.path}/{partition}/part-*").matches()
            return len(set(_WRITE_ID_PATTERN.findall(" ".join(files))))

        if to_compact := {
            partition
            for partition in partitions
            if count_writes(partition) > max_writes
        }:
            self.rewrite(to_compact, lambda df: df)

    def recover(self) -> None:
        """Apply the pending journal entry, if there is one."""
        pending_file = HadoopPath(self.spark, self._pending_path)
        if pending_json := pending_file.read_text(otherwise=""):
            journal_df = read_table(self.spark, self._journal_path, self.schema)
            self._write(journal_df, json.loads(pending_json)["emptied"])
            pending_file.write_text("")

    def _staged(self, df: DataFrame) -> DataFrame:
        return overwrite_table(df.select(self.schema.names), self._incoming_path)

    def _commit(
        self, df: DataFrame, affected_partitions: Set[str] = frozenset()
    ) -> None:
        df = overwrite_table(df, self._journal_path)
        to_truncate = (
            affected_partitions - self.partitions_of(df) if affected_partitions else ()
        )
        pending_json = json.dumps({"emptied": sorted(to_truncate)})
        HadoopPath(self.spark, self._pending_path).write_text(pending_json)
        self.recover()

    def _write(self, df: DataFrame, to_truncate: Iterable[str] = ()) -> None:
        rebalanced_df = self._sized(df)
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)
        for partition in to_truncate:
            overwrite_table(
                rebalanced_df.drop(*self.partition_by).limit(0),
                f"{self.path}/{partition}",
            )

    def _sized(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).hint("rebalance", *self.partition_by)

    @property
    def _incoming_path(self) -> str:
        return f"{self.path}/_journal/incoming"

    @property
    def _journal_path(self) -> str:
        return f"{self.path}/_journal/content"

    @property
    def _pending_path(self) -> str:
        return f"{self.path}/_journal/pending.json"
