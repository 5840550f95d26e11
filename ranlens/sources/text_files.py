"""Read raw measurement text files: ``<root>/<yyyyMMddHH...>/<file>``, one record per line.

Hourly folders may also use Hive-style partition names, ``folder=<yyyyMMddHH...>``.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from ranlens.sources.dataset import UNLIMITED_FILE_AGE
from ranlens.sources.filesystem import HadoopPath

log = logging.getLogger(__name__)

_PARTITION_PREFIX = "folder="


def read_measurement_files(
    spark: SparkSession, root: str, days: Sequence[str]
) -> DataFrame:
    """Read the hourly folders for the given days into ``folder``, ``file`` and ``line`` columns.

    Days must be formatted as ``yyyyMMdd``. Folders for other days are not listed, and days with
    no data are skipped.
    """
    for day in days:
        if not re.fullmatch("[0-9]{8}", day):
            raise ValueError(f"{day!r} is not a day in the form yyyyMMdd")
    input_patterns = []
    for day in sorted(set(days)):
        pattern = f"{root}/{{{day},{_PARTITION_PREFIX}{day}}}*"
        if HadoopPath(spark, pattern).has_matches():
            input_patterns.append(pattern)
        else:
            log.warning("No measurements of %s in %s", day, root)
    return _with_origin(spark.read.text(input_patterns))


def stream_measurement_files(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files arriving in new or existing hourly folders, with the batch reader's schema."""
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_origin(reader.text(f"{root}/{{[0-9],{_PARTITION_PREFIX}}}*"))


def _with_origin(text_df: DataFrame) -> DataFrame:
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return text_df.select(
        substring_index(parent_dir, _PARTITION_PREFIX, -1).alias("folder"),
        col("_metadata.file_name").alias("file"),
        col("value").alias("line"),
    )
