"""Plans that analyse individual cells, neighbour relations and PCI assignments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ranlens.plans.network import Network
from ranlens.radio import (
    cells,
    codes,
    history,
    neighbours,
    regions,
    relations,
    reports,
    sketches,
)


def cell_rsrp_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each serving cell's RSRP histogram in 5 dB bins, with the cumulative distribution."""
    return cells.build_rsrp_histogram(Network(spark, data_dir).reports)


def cell_rsrp_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cell-edge, median and upper RSRP quantiles of each serving cell."""
    return sketches.estimate_rsrp_quantiles(Network(spark, data_dir).usable)


def cell_overshoot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's coverage distance from its site and flag overshooting cells."""
    network = Network(spark, data_dir)
    return cells.detect_overshoot(network.reports, network.current_sites)


def cell_azimuths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's actual azimuth to detect misaligned antennas and crossed feeders."""
    network = Network(spark, data_dir)
    antennas = network.dataset.table("cell_antennas")
    return cells.estimate_azimuths(network.reports, network.current_sites, antennas)


def cell_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's carrier and PCI history, with validity periods."""
    return history.build_pci_history(Network(spark, data_dir).dated)


def cell_silences(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Find days when a cell's traffic fell far below its baseline, indicating a silent outage."""
    return history.find_silent_periods(Network(spark, data_dir).dated, through)


def cell_coverage_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cell's service area into its main patch and disconnected coverage islands."""
    return regions.find_service_patches(Network(spark, data_dir).serving_cells)


def path_loss_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-cell path loss model of signal strength against distance from the site."""
    network = Network(spark, data_dir)
    return cells.fit_path_loss(network.placed, network.current_sites)


def ncell_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify neighbours by proximity alone, matching sites in the surrounding 5 by 5 squares."""
    network = Network(spark, data_dir)
    return neighbours.join_nearby_sites(network.neighbour_signals, network.sites)


def neighbour_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise neighbour match methods and nearest-site match accuracy per carrier."""
    network = Network(spark, data_dir)
    return neighbours.audit_neighbour_matches(
        network.hearings, network.sites, network.grid
    )


def neighbour_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured neighbour relations, with observation counts and signal strength."""
    return Network(spark, data_dir).relations


def cell_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells by centrality in the neighbour graph to prioritise tuning."""
    return relations.compute_influence(Network(spark, data_dir).relations)


def cell_fallback_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each cell's traffic other cells could serve if it were switched off."""
    network = Network(spark, data_dir)
    lines = network.stored_lines
    signals = neighbours.neighbour_signals(neighbours.lines_to_observations(lines))
    identified = neighbours.identify_neighbours(
        signals, lines, network.sites, network.grid
    )
    return relations.compute_fallback_coverage(lines, identified)


def pci_mod3_interference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strong co-channel neighbours whose reference signals collide with the serving cell's."""
    return codes.find_mod3_interference(
        reports.aggregate_interferers(Network(spark, data_dir).placed)
    )


def pci_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cells that serve the same squares with the same carrier and PCI."""
    return codes.find_collisions(Network(spark, data_dir).serving_cells)


def pci_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serving cells for which one neighbour PCI maps to multiple cells."""
    network = Network(spark, data_dir)
    return codes.find_confusions(network.hearings, network.identified_neighbours)


def pci_reuse_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other cell with the same carrier and PCI for each cell in the inventory."""
    network = Network(spark, data_dir)
    return codes.compute_reuse_distances(network.current_sites, network.grid)
