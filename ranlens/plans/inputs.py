"""Plans that load and validate the radio inputs: measurement lines, grid and site inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranlens.jobs import intake
from ranlens.jobs.sql_surface import run_sql
from ranlens.plans.network import Network
from ranlens.plans.targets import get_output_folder
from ranlens.radio import audits, measurements, reports, sites, sketches
from ranlens.sources.dataset import Dataset

SITES_PER_SQUARE_SQL = """
    SELECT square.id, square.xIndex, square.yIndex,
           count(*) AS site_rows, count(DISTINCT earfcn) AS carriers
    FROM (SELECT grid_square(longitude, latitude) AS square, earfcn FROM site_lte)
    GROUP BY ALL
"""


def measurement_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line that has signal values and a position into twelve typed fields."""
    return Network(spark, data_dir).usable


def measurement_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine malformed lines with a rejection reason; in ``strict`` mode, fail if any exist."""
    malformed = measurements.find_malformed_lines(Network(spark, data_dir).lines)
    return intake.quarantine_malformed_lines(
        malformed, get_output_folder(spark, target, "measurement_quarantine"), strict
    )


def measurement_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per handset report, with its neighbours nested strongest first."""
    return reports.aggregate_reports(Network(spark, data_dir).placed)


def measurement_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line processing outcomes and duplicates per base station and day."""
    network = Network(spark, data_dir)
    return audits.audit_line_yield(network.lines, network.grid)


def frequent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates reported unusually often, such as default position fixes."""
    return sketches.frequent_positions(Network(spark, data_dir).usable)


def grid_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid's ordered longitude and latitude intervals, with their boundary precedence."""
    return Network(spark, data_dir).grid.axes


def grid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable line to its grid square, dropping lines outside the grid."""
    return Network(spark, data_dir).placed


def grid_definition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid rows and missing squares in the grid definition."""
    return audits.audit_grid(Network(spark, data_dir).grid)


def grid_lookup_sql(
    spark: SparkSession, data_dir: str, statement: str = SITES_PER_SQUARE_SQL
) -> DataFrame:
    """Run SQL over the tables with ``grid_square``; by default, count inventory rows per square."""
    return run_sql(Dataset(spark, data_dir), statement)


def site_positions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign inventory rows to grid squares and quarantine unassignable rows in ``target``."""
    network = Network(spark, data_dir)
    target = get_output_folder(spark, target, "site_positions")
    return sites.flag_current(
        intake.load_sites(network.inventory, network.grid, target)
    )


def site_inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inventory and measurements to find unlisted cells, silent cells and PCI mismatches."""
    network = Network(spark, data_dir)
    return audits.audit_inventory(network.usable, network.inventory)


def site_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's inventory position with the centre of the positions its cell serves."""
    network = Network(spark, data_dir)
    return audits.audit_site_positions(network.placed, network.current_sites)
