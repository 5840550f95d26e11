"""Job that audits cells against the inventory and combines the findings into a ranked worklist."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from ranlens.concurrency import run_concurrently
from ranlens.functions.text import is_id_present
from ranlens.jobs.intake import read_inventory
from ranlens.operators.ordering import sliced_running_totals
from ranlens.radio import (
    audits,
    cells,
    codes,
    history,
    measurements,
    reports,
    serving,
    sites,
)
from ranlens.radio.grid import Grid
from ranlens.sources.database import IdRanges
from ranlens.sources.dataset import Dataset
from ranlens.sources.stores import Store
from ranlens.workspace import materialize, temporary_steps


@dataclass(frozen=True)
class WorklistJob:
    """Reads the inventory from ``site_store`` and overwrites ``table`` in ``store``.

    The output has each cell's ``findings``, ``tac``, ``reports``, ``weak_reports`` and rank
    (``place``). Cells are ranked by weak report count, then total report count, both descending.
    """

    site_store: Store
    store: Store
    site_table: str = "site_lte"
    table: str = "cell_worklist"
    site_ranges: IdRanges = IdRanges(count=8)

    @temporary_steps()
    def run(self, dataset: Dataset) -> None:
        """Audit cells using the dataset's grid, antenna plan and measurements (parsed once)."""
        spark = dataset.spark
        grid = Grid(dataset.table("grid_info"))
        inventory, lines = run_concurrently(
            spark,
            lambda: read_inventory(
                spark, self.site_store, self.site_table, self.site_ranges
            ),
            lambda: materialize(_locate_measurements(dataset.table("mro_lines"), grid)),
        )
        usable = lines.filter(measurements.is_usable())
        located = usable.filter("id IS NOT NULL")
        current_sites, report_rsrp = run_concurrently(
            spark,
            lambda: materialize(
                sites.current_sites(sites.assign_sites_to_grid(inventory, grid))
            ),
            lambda: materialize(reports.aggregate_report_rsrp(located)),
        )
        antennas = dataset.table("cell_antennas")
        findings = run_concurrently(
            spark,
            lambda: _find_inventory_mismatches(usable, inventory),
            lambda: _label_finding(
                "position",
                audits.audit_site_positions(located, current_sites).filter("suspect"),
            ),
            lambda: _label_finding(
                "overshoot",
                cells.detect_overshoot(report_rsrp, current_sites).filter("overshoots"),
            ),
            lambda: _label_finding(
                "azimuth",
                cells.estimate_azimuths(report_rsrp, current_sites, antennas).filter(
                    "turned"
                ),
            ),
            lambda: _label_finding("collision", _find_code_collisions(located)),
            lambda: _label_finding("silence", history.find_silent_periods(lines)),
        )
        worklist = _rank_worklist(
            reduce(DataFrame.union, findings), report_rsrp, current_sites
        )
        self.store.overwrite(worklist, self.table)


def _locate_measurements(lines: DataFrame, grid: Grid) -> DataFrame:
    return grid.locate(
        measurements.parse_dated_lines(lines), *measurements.POSITION_FIELDS
    )


def _label_finding(finding: str, flagged_cells: DataFrame) -> DataFrame:
    return flagged_cells.select("ecgi", lit(finding).alias("finding"))


def _find_inventory_mismatches(usable: DataFrame, inventory: DataFrame) -> DataFrame:
    audit_results = audits.audit_inventory(usable, inventory).selectExpr(
        "ecgi", "verdict AS finding"
    )
    return audit_results.filter("finding IN ('unlisted', 'mismatch')")


def _find_code_collisions(located: DataFrame) -> DataFrame:
    return codes.find_colliding_cells(
        serving.serving_cells(serving.aggregate_report_totals(located))
    )


def _rank_worklist(
    findings: DataFrame, report_rsrp: DataFrame, current_sites: DataFrame
) -> DataFrame:
    # Overshoot and azimuth are measured from the site, so suppress both if its position is wrong.
    filtered_sql = "array_except(found, array('overshoot', 'azimuth'))"
    findings_sql = f"if(array_contains(found, 'position'), {filtered_sql}, found)"
    report_counts = report_rsrp.groupBy("ecgi").agg(
        count("*").alias("reports"),
        count_if(col("rsrp") < reports.WEAK_RSRP_THRESHOLD).alias("weak_reports"),
    )
    flagged_cells = materialize(
        findings.filter(is_id_present("ecgi"))
        .groupBy("ecgi")
        .agg(collect_set("finding").alias("found"))
        .selectExpr("ecgi", f"concat_ws(',', sort_array({findings_sql})) AS findings")
        .join(current_sites.select("ecgi", "tac"), "ecgi", "left")
        .join(report_counts, "ecgi", "left")
        .fillna(0, ["reports", "weak_reports"])
        .selectExpr(
            "*", "struct(-weak_reports AS weak, -reports AS all, ecgi) AS urgency"
        )
    )
    return sliced_running_totals(flagged_cells, [], ["urgency"], lit(1)).selectExpr(
        "ecgi", "running AS place", "tac", "findings", "reports", "weak_reports"
    )
