"""Plans that each rebuild one of the five Parquet coverage tables from all measurement lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ranlens.jobs.rolling import RollingWindowTable
from ranlens.plans.network import Network
from ranlens.plans.targets import get_output_folder
from ranlens.radio import serving
from ranlens.sources.csv_files import export_csv
from ranlens.sources.tables import overwrite_table
from ranlens.workspace import materialize

# Default window end dates for the rolling table refresh.
EXAMPLE_END_DAYS = ("20181104", "20181105", "20181106")


def scell_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the serving-cell table: report count and mean signal per cell and square."""
    df = Network(spark, data_dir).serving_cells.select(*serving.TABLE_COLUMNS)
    return overwrite_table(df, get_output_folder(spark, target, "scell_report"))


def ncell_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the neighbour table: signal strength and matched cell per neighbour and square."""
    df = Network(spark, data_dir).identified_neighbours
    return overwrite_table(df, get_output_folder(spark, target, "ncell_report"))


def grid_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the grid table: bounds, reports and serving cells per measured square."""
    df = _square_totals(spark, data_dir)
    return overwrite_table(df, get_output_folder(spark, target, "grid_summary"))


def scell_avg(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the serving-carrier table: report-weighted mean signal per square and carrier."""
    df = serving.compute_carrier_means(Network(spark, data_dir).serving_cells, "LteSc")
    return overwrite_table(df, get_output_folder(spark, target, "scell_avg"))


def ncell_avg(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the neighbour-carrier table: line-weighted mean signal per square and carrier."""
    df = serving.compute_carrier_means(
        Network(spark, data_dir).neighbour_signals, "LteNc"
    )
    return overwrite_table(df, get_output_folder(spark, target, "ncell_avg"))


def grid_summary_csv_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    preview_rows: int = 100,
) -> DataFrame:
    """Export the full grid table to a single CSV file sorted by id and return its first rows."""
    df = _square_totals(spark, data_dir)
    target = get_output_folder(spark, target, "grid_summary_csv_export")
    exported = export_csv(df, f"{target}/grid_summary.csv", order_by=["id"])
    # A single task reads the exported file sequentially, so these ids are consecutive from 0.
    numbered = exported.selectExpr(
        "int(monotonically_increasing_id() + 1) AS row_no", "*"
    )
    return numbered.limit(preview_rows)


def grid_rolling_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    end_days: Sequence[str] = EXAMPLE_END_DAYS,
) -> DataFrame:
    """Refresh the rolling three-day serving-cell table for each end day and return all snapshots."""
    network = Network(spark, data_dir)
    target = get_output_folder(spark, target, "grid_rolling_refresh")
    table = RollingWindowTable(
        network.lines, network.grid, f"{target}/days", f"{target}/cells"
    )
    snapshots = [
        materialize(table.refresh(day).select(lit(day).alias("end_day"), "*"))
        for day in end_days
    ]
    return reduce(DataFrame.unionByName, snapshots)


def _square_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    network = Network(spark, data_dir)
    return serving.compute_square_totals(network.serving_cells, network.grid.definition)
