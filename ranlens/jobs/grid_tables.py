"""Job that builds the five coverage tables in a database from raw measurement files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from ranlens.concurrency import run_concurrently
from ranlens.jobs import intake
from ranlens.radio import measurements, neighbours, serving
from ranlens.radio.grid import SQUARE_COLUMNS, Grid
from ranlens.sources.csv_files import read_grid_csv
from ranlens.sources.database import IdRanges
from ranlens.sources.stores import Store
from ranlens.sources.text_files import read_measurement_files
from ranlens.workspace import materialize, materialize_measuring, temporary_steps

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableNames:
    """Names of the five output tables."""

    ncell_report: str = "ncell_report"
    scell_report: str = "scell_report"
    grid_summary: str = "grid_summary"
    scell_avg: str = "scell_avg"
    ncell_avg: str = "ncell_avg"


@dataclass(frozen=True)
class GridJob:
    """Builds the coverage tables for ``days``, given in ``yyyyMMdd`` format.

    The inventory is read from ``site_store`` if set, otherwise from ``store``. Rejected lines and
    sites are written under ``rejects``; with ``strict``, a malformed line fails the job before any
    table is modified. ``keep_margin`` and ``edge_rule`` are passed to :class:`Grid`.
    """

    measurement_root: str
    days: Sequence[str]
    grid_csv: str
    store: Store
    rejects: str
    tables: TableNames = TableNames()
    site_table: str = "site_lte"
    site_store: Store | None = None
    site_ranges: IdRanges = IdRanges()
    strict: bool = False
    keep_margin: bool = False
    edge_rule: str = "deepest"

    @temporary_steps()
    def run(self, spark: SparkSession) -> None:
        """Overwrite all five tables. A database replaces them together once all are loaded."""
        grid = Grid(
            read_grid_csv(spark, self.grid_csv), self.keep_margin, self.edge_rule
        )
        sites, (located, malformed) = run_concurrently(
            spark, partial(self._sites, spark, grid), partial(self._lines, spark, grid)
        )
        intake.quarantine_malformed_lines(
            malformed, f"{self.rejects}/lines", self.strict
        )
        results = build_coverage_tables(located, sites, grid)
        table_names = asdict(self.tables)
        tables = {table_names[key]: results[key] for key in table_names}
        self.store.overwrite_all(tables, stored=[self.tables.scell_report])
        log.info("Replaced %s", ", ".join(tables))

    def _sites(self, spark: SparkSession, grid: Grid) -> DataFrame:
        store = self.site_store or self.store
        inventory = intake.read_inventory(
            spark, store, self.site_table, self.site_ranges
        )
        return materialize(intake.load_sites(inventory, grid, f"{self.rejects}/sites"))

    def _lines(self, spark: SparkSession, grid: Grid) -> tuple[DataFrame, DataFrame]:
        return _split_located_and_malformed(
            read_measurement_files(spark, self.measurement_root, self.days), grid
        )


def build_coverage_tables(
    located: DataFrame, sites: DataFrame, grid: Grid
) -> dict[str, DataFrame]:
    """Build the five tables, keyed by name, from two shared aggregations of the located lines."""
    cells, signals = run_concurrently(
        located.sparkSession,
        lambda: materialize(
            serving.serving_cells(serving.aggregate_report_totals(located))
        ),
        lambda: materialize(
            neighbours.neighbour_signals(neighbours.lines_to_observations(located))
        ),
    )
    return {
        "ncell_report": neighbours.identify_neighbours(signals, cells, sites, grid),
        "scell_report": cells.select(*serving.TABLE_COLUMNS),
        "grid_summary": serving.compute_square_totals(cells, grid.definition),
        "scell_avg": serving.compute_carrier_means(cells, "LteSc"),
        "ncell_avg": serving.compute_carrier_means(signals, "LteNc"),
    }


def _split_located_and_malformed(
    lines: DataFrame, grid: Grid
) -> tuple[DataFrame, DataFrame]:
    """Return the lines located on the grid and the malformed lines, scanning the raw text once."""
    origin_cols = measurements.origin_columns(lines)
    signal_cols = [
        name
        for name in measurements.FIELD_INDEXES
        if name not in measurements.POSITION_FIELDS
    ]
    classified, counts = materialize_measuring(
        grid.locate(measurements.parse_lines(lines), *measurements.POSITION_FIELDS)
        .filter(
            measurements.is_malformed()
            | (measurements.is_usable() & col("id").isNotNull())
        )
        .select(
            *origin_cols,
            *signal_cols,
            *SQUARE_COLUMNS,
            measurements.parse_error_details().alias("fault"),
        ),
        placed=count_if(col("fault").isNull()),
        malformed=count("fault"),
    )
    log.info("%(placed)d lines placed, %(malformed)d malformed", counts)
    return (
        classified.filter("fault.reason IS NULL").drop("fault"),
        classified.filter("fault.reason IS NOT NULL").select(*origin_cols, "fault.*"),
    )
