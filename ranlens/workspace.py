"""Intermediate tables in the cluster's shared directory.

Results that are reused by several downstream steps, or produced by an iteration, are written as
Parquet under ``spark.checkpoint.dir``. Unlike cached data, they survive executor loss, support
column pruning and give the planner accurate sizes for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import cache, wraps
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ranlens.session import is_local
from ranlens.sources.filesystem import HadoopPath

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "temporary_steps", default=None
)
_temp_dir_lock = Lock()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder shared by all executors."
        )
    with _temp_dir_lock:
        return f"file:{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="ranlens-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted no later than application exit."""
    path = f"{get_shared_dir(spark)}/ranlens-{label}-{uuid.uuid4().hex}"
    delete_dir = HadoopPath(spark, path).create_temporary_folder()
    if stack := _cleanup_stack.get():
        stack.callback(delete_dir)
    return path


def create_persistent_dir(spark: SparkSession, label: str) -> str:
    """Create a directory like :func:`new_folder`, exempt from :func:`temporary_steps` cleanup."""
    return Context().run(new_folder, spark, label)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the directories that this thread created within the block.

    This prevents recurring work from accumulating directories in a long-running application.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def temporary_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each step in the block as soon as that step finishes.

    Otherwise they accumulate until the next JVM garbage collection.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
    if original_value is None:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating the lineage."""
    spark = rows.sparkSession
    path = new_folder(spark, "step")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measuring(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect ``measures`` as observed metrics in the same pass."""
    if not measures:
        return materialize(rows), {}
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get


def keeping_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_steps():
            return outer_context.run(materialize, compute(*args, **kwargs))

    return wrapper


class IterationState:
    """Materialized state of an iterative algorithm. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._latest = ExitStack()
        if stack := _cleanup_stack.get():
            stack.callback(lambda: self._latest.close())

    def store(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run :func:`materialize_measuring`, then delete the previous iteration's output."""
        with self._latest, ExitStack() as stack:
            context = copy_context()
            context.run(_cleanup_stack.set, stack)
            result = context.run(materialize_measuring, rows, **measures)
            self._latest = stack.pop_all()
        return result
