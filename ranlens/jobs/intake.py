"""Ingestion of radio inputs. Invalid rows are quarantined with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranlens.radio.grid import Grid
from ranlens.radio.sites import assign_sites_to_grid, find_rejected_sites
from ranlens.sources.database import IdRanges
from ranlens.sources.stores import Store
from ranlens.sources.tables import overwrite_table
from ranlens.workspace import materialize


class MalformedLinesError(ValueError):
    """Raised in strict mode when measurement lines cannot be parsed."""


def quarantine_malformed_lines(
    malformed: DataFrame, path: str, strict: bool = False
) -> DataFrame:
    """Overwrite and return the quarantine table, partitioned by reason.

    In strict mode, any malformed line raises an error after the lines are written for inspection.
    """
    quarantined = overwrite_table(malformed.hint("rebalance"), path, ["reason"])
    if strict and not quarantined.isEmpty():
        raise MalformedLinesError(
            f"{quarantined.count()} malformed measurement lines; see {path}"
        )
    return quarantined


def read_inventory(
    spark: SparkSession, store: Store, table: str, id_ranges: IdRanges
) -> DataFrame:
    """Snapshot the site inventory and cast it to the standard schema; ``tac`` is optional."""
    raw = store.read(spark, table, id_ranges)
    has_tac = "tac" in map(str.lower, raw.columns)
    typed = raw.selectExpr(
        "bigint(id) AS id",
        *(f"try_cast({name} AS INT) AS {name}" for name in ("pci", "earfcn")),
        *(f"string({name}) AS {name}" for name in ("ecgi", "longitude", "latitude")),
        f"string({'tac' if has_tac else 'NULL'}) AS tac",
    )
    return materialize(typed.hint("rebalance"))


def load_sites(inventory: DataFrame, grid: Grid, rejects_path: str) -> DataFrame:
    """Return the sites on the grid; write the rest to ``rejects_path``, partitioned by reason."""
    overwrite_table(find_rejected_sites(inventory, grid), rejects_path, ["reason"])
    return assign_sites_to_grid(inventory, grid)
