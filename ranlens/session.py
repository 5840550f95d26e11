"""SparkSession factories with defaults tuned for this library. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Measurement data compresses about 10x, so even 512 KB justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    # Iterative jobs reuse generated code across iterations only while it stays in this cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Task overhead is low in local mode, so even small shuffles are worth spreading across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A separate class loader per streaming query would recompile all generated code each time.
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session; master, memory, cores and shuffle sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def create_local_session(
    app_name: str, cores: int, memory: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that runs in local mode."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_session(
        app_name, {**_LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
