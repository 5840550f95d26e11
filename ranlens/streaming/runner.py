"""Helpers to start streaming queries, configure their triggers and await termination."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ranlens.sources.tables import PartitionedTable, read_table
from ranlens.workspace import temporary_steps

# State grows with the data, so use RocksDB to keep it off the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOutput:
    """A running query, a reader for its output table and a callback to run after termination."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    finish: Callable[[], None] = lambda: None


@dataclass(frozen=True)
class Runner:
    """Runs a job's streaming queries, resuming from ``checkpoint``.

    With a trigger ``interval`` such as '1 minute', queries run until stopped. Without one, they
    process the available data and terminate, which suits scheduled runs. A checkpoint is tied to
    its target tables: keep or delete them together.
    """

    checkpoint: str
    interval: str | None = None

    def append(
        self, name: str, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> StreamOutput:
        """Append the stream to a Parquet table whose commit log gives exactly-once semantics."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        query = self._start(name, df.sparkSession, writer)
        return StreamOutput(query, lambda: read_table(df.sparkSession, path, df.schema))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        key_columns: Sequence[str],
    ) -> StreamOutput:
        """Upsert the updated rows of a streaming aggregation. Replaying a batch is idempotent."""
        table = PartitionedTable(df.sparkSession, path, df.schema, tuple(partition_by))
        query = self.each_batch(
            name, df, lambda batch_df, _: table.upsert(batch_df, key_columns)
        )
        return StreamOutput(query, table.read)

    def each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID; the last may be replayed."""
        writer = df.writeStream.outputMode("update").foreachBatch(
            temporary_steps()(process_batch)
        )
        return self._start(name, df.sparkSession, writer)

    def _start(
        self, name: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger_options).option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )
        with _temporary_state_store_defaults(spark):
            return writer.start()


def await_outputs(*outputs: StreamOutput) -> list[DataFrame]:
    """Wait for all queries to terminate and return their tables. If one fails, stop them all."""
    try:
        active_queries = [output.query for output in outputs]
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for output in outputs:
            output.query.stop()
    for output in outputs:
        output.finish()
    return [output.read() for output in outputs]


@contextmanager
def _temporary_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store options.

    A query copies the session config when it starts, so the session can be restored afterwards.
    """
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
