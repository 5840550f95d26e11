"""The site inventory: a manually maintained table that usually has one row per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ranlens.functions.text import parse_number, to_short_ecgi
from ranlens.operators.evaluation import with_columns_once
from ranlens.radio.grid import SQUARE_COLUMNS, Grid

_REJECT_REASON_SQL = """
    CASE WHEN pci IS NULL OR earfcn IS NULL THEN 'no_code'
         WHEN east IS NULL OR north IS NULL THEN 'bad_position'
         WHEN id IS NULL THEN 'off_grid' END AS reason
"""


def assign_sites_to_grid(inventory: DataFrame, grid: Grid) -> DataFrame:
    """Return sites with an EARFCN, a PCI and an on-grid position, using the short ECGI format."""
    sites = _with_numeric_coordinates(
        inventory.filter("pci IS NOT NULL AND earfcn IS NOT NULL")
    )
    return (
        grid.place(sites, "east", "north")
        .withColumns(
            {
                "ecgi": to_short_ecgi("ecgi"),
                "longitude": sites.east,
                "latitude": sites.north,
            }
        )
        .select(
            "site_id",
            "ecgi",
            "pci",
            "earfcn",
            "tac",
            "longitude",
            "latitude",
            *SQUARE_COLUMNS,
        )
    )


def find_rejected_sites(inventory: DataFrame, grid: Grid) -> DataFrame:
    """Return the raw rejected rows with a ``reason``: 'no_code', 'bad_position' or 'off_grid'."""
    located = grid.locate(_with_numeric_coordinates(inventory), "east", "north")
    source_columns = [name for name in inventory.columns if name != "id"]
    return located.selectExpr("site_id", *source_columns, _REJECT_REASON_SQL).filter(
        "reason IS NOT NULL"
    )


def current_sites(sites: DataFrame) -> DataFrame:
    """Return the latest grid-assigned record for each cell."""
    latest = F.max(struct(*(name for name in sites.columns if name != "ecgi")))
    identified_sites = sites.filter("ecgi IS NOT NULL")
    return (
        identified_sites.groupBy("ecgi")
        .agg(latest.alias("latest"))
        .select("ecgi", "latest.*")
    )


def flag_current(sites: DataFrame) -> DataFrame:
    """Add an ``is_current`` flag marking the latest record for each cell."""
    latest = current_sites(sites.select("site_id", "ecgi")).selectExpr(
        "site_id", "true AS latest"
    )
    joined = sites.join(latest, "site_id", "left")
    return joined.selectExpr("* EXCEPT (latest)", "latest IS NOT NULL AS is_current")


def to_proximity_targets(sites: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the target coordinates that proximity joins expect."""
    return sites.selectExpr(*columns, "xIndex AS target_x", "yIndex AS target_y")


def _with_numeric_coordinates(inventory: DataFrame) -> DataFrame:
    renamed = inventory.withColumnRenamed("id", "site_id")
    return with_columns_once(
        renamed, east=parse_number("longitude"), north=parse_number("latitude")
    )
