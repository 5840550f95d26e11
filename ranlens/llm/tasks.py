"""Helpers for running NumPy code in Spark tasks: code shipping, task sizing and batch limits."""

from __future__ import annotations

import ctypes
import io
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from importlib.resources import files
from itertools import chain
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ranlens.llm.arrays import find_group_offsets, iter_batch_slices
from ranlens.sources.filesystem import HadoopPath
from ranlens.workspace import create_persistent_dir

# Arrays built from this many bytes of text fit in the CPU cache.
BATCH_BYTES = 1 << 20

# Spark's default Arrow batches are up to 64 MB, held off-heap by the executor and again by Python.
_TRANSFER_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield columns matching ``schema``.

    Sets small Arrow batch limits on the session unless they are already configured.
    """
    spark = df.sparkSession
    ship_library(spark)
    for name, value in _TRANSFER_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, None) or value)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows containing about ``limit`` bytes of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, text_batches(batches, limit)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    num_partitions: int,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the integer column ``key`` and apply ``func``. The caller must bound group sizes.

    Consecutive keys go to different partitions, so a few large groups do not pile up in one task.
    """
    partitioned = df.repartitionById(
        num_partitions, pmod(key, lit(num_partitions)).cast("int")
    )
    return map_partitions(
        partitioned.sortWithinPartitions(key),
        lambda batches: chain.from_iterable(map(func, _groups(batches, key))),
        schema,
    )


def text_batches(batches: Batches, limit: int = BATCH_BYTES) -> Batches:
    """Split batches to ``limit`` bytes of ``text``; an oversized text gets its own batch."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def compute_num_tasks(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count that respects ``max_per_task``, using all cores if ``min_per_task`` allows."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_size / max_per_task),
        min(2 * cores, total_size // min_per_task),
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to current and future executors, once per application."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            directories = [("ranlens", files("ranlens"))]
            for prefix, directory in directories:
                for entry in directory.iterdir():
                    if entry.is_dir():
                        directories.append((f"{prefix}/{entry.name}", entry))
                    elif entry.name.endswith(".py"):
                        archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
        path = f"{create_persistent_dir(spark, 'code')}/ranlens-{uuid.uuid4().hex}.zip"
        HadoopPath(spark, path).write_bytes(zip_buffer.getvalue())
        context.addPyFile(path)
        _shipped_contexts.add(context)


def _release_unused_memory() -> None:
    """Release unused memory, since allocators in reused workers would hold their peak usage."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def _groups(batches: Batches, key: str) -> Batches:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        offsets = find_group_offsets(batch[key].to_numpy())
        for start, stop in zip(offsets[:-1], offsets[1:]):
            if buffered and buffered[0][key][0] != batch[key][start]:
                group, buffered = pa.concat_batches(buffered), []
                yield group
            buffered.append(batch[start:stop])
    if buffered:
        group, buffered = pa.concat_batches(buffered), []
        yield group
