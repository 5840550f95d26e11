"""Read and write CSV files with a header (RFC 4180), preserving string values exactly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ranlens.sources.filesystem import HadoopPath
from ranlens.workspace import new_folder, temporary_steps

GRID_COLUMNS = ("id", "longitude_min", "longitude_max", "latitude_min", "latitude_max")

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a single CSV file, overwriting ``path``, and return the file read back.

    Nulls are written as empty fields and empty strings as ``""``. Sorting and formatting run on
    the executors. A single file needs a single writer, so the driver then concatenates the part
    files as a byte stream.
    """
    spark = df.sparkSession
    parts = {"header": df.limit(0), "body": df.orderBy(*order_by) if order_by else df}
    with temporary_steps():
        staging_dir = new_folder(spark, "export")
        for name, part in parts.items():
            writer = part.write.options(
                **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=0
            )
            writer.csv(
                f"{staging_dir}/{name}", header=name == "header", compression="none"
            )
        HadoopPath(spark, path).write_joined(
            [HadoopPath(spark, f"{staging_dir}/{n}/part-*") for n in parts]
        )
    return read_export(spark, path, df.schema)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an exported CSV file, preserving row order."""
    # Without a distinct nullValue sentinel, the reader also parses "" as null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, nullValue=null_sentinel
    )
    return reader.schema(schema).csv(path, mode="FAILFAST")


def read_grid_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a grid definition as five string columns.

    Columns are matched by header name, in any order, as ``longitudeMin`` or ``longitude_min``.
    """

    def normalise_name(name: str) -> str:
        return name.replace("_", "").strip().lower()

    df = spark.read.options(**_CSV_OPTIONS).csv(path)
    column_lookup = {normalise_name(name): name for name in df.columns}
    missing_columns = [
        name for name in GRID_COLUMNS if normalise_name(name) not in column_lookup
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the grid columns {', '.join(missing_columns)}")
    return df.select(
        [column_lookup[normalise_name(name)] for name in GRID_COLUMNS]
    ).toDF(*GRID_COLUMNS)
