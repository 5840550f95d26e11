"""Plans that build coverage and traffic maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranlens.plans.network import Network
from ranlens.plans.targets import get_output_folder
from ranlens.radio import (
    coverage,
    neighbours,
    outlines,
    regions,
    reports,
    serving,
    sketches,
)
from ranlens.radio.kpi_map import build_kpi_map
from ranlens.sources.tables import PartitionedTable, overwrite_table
from ranlens.workspace import materialize


def grid_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise mean serving signal, lines and serving cells per square, with its bounds."""
    network = Network(spark, data_dir)
    return coverage.summarise_signal(network.placed, network.grid.definition)


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and cell-edge signal strength per square and flag weak coverage."""
    return coverage.compute_square_coverage(Network(spark, data_dir).reports)


def grid_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each square as good, coverage-limited or interference-limited."""
    return coverage.classify_square_quality(Network(spark, data_dir).placed)


def grid_isolated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate reports with no neighbour measurements, where coverage depends on a single cell."""
    network = Network(spark, data_dir)
    return coverage.find_isolated_reports(network.lines, network.grid)


def grid_dominant_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cell with the most reports in each square, with its share and the runner-up."""
    return serving.find_dominant_cells(Network(spark, data_dir).serving_cells)


def best_server_outlines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export each cell's best-server areas as GeoJSON polygons and return their rings."""
    network = Network(spark, data_dir)
    dominant_cells = serving.find_dominant_cells(network.serving_cells)
    rings = materialize(
        outlines.trace_dominant_cell_rings(dominant_cells, network.grid)
    )
    features = outlines.to_geojson_features(rings, network.grid)
    features.write.mode("overwrite").text(
        get_output_folder(spark, target, "best_server_outlines")
    )
    return rings


def grid_kpi_map(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the five KPIs per day and square, allocating each cell's events by report count."""
    network = Network(spark, data_dir)
    kpi_map = build_kpi_map(
        network.events, network.dataset.table("event_cells"), network.serving_cells
    )
    target = get_output_folder(spark, target, "grid_kpi_map")
    return overwrite_table(
        kpi_map.hint("rebalance", "local_date"), target, ["local_date"]
    )


def grid_pyramid(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the coverage map as six zoom levels of tiles for a map viewer."""
    tiles = coverage.build_tile_pyramid(Network(spark, data_dir).reports)
    return overwrite_table(
        tiles, get_output_folder(spark, target, "grid_pyramid"), ["zoom"]
    )


def grid_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each square's signal and serving cells with its previous measured day."""
    return coverage.compute_daily_changes(Network(spark, data_dir).reports)


def grid_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps in the coverage map from nearby measured squares."""
    network = Network(spark, data_dir)
    return coverage.interpolate_gaps(network.square_levels, network.grid)


def grid_carrier_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find squares where another carrier has a stronger signal than the serving carrier."""
    lines = Network(spark, data_dir).stored_lines
    cells = serving.serving_cells(serving.aggregate_report_totals(lines))
    signals = neighbours.neighbour_signals(neighbours.lines_to_observations(lines))
    return serving.find_carrier_gaps(
        serving.compute_carrier_means(cells, "LteSc"),
        serving.compute_carrier_means(signals, "LteNc"),
    )


def grid_nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest site locations to each measured square, with the reports they serve."""
    network = Network(spark, data_dir)
    return coverage.find_nearest_sites(
        network.reports, network.current_sites, network.grid
    )


def grid_overlap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a usable signal overlaps with three or more co-channel cells of similar strength."""
    return coverage.compute_overlap(
        reports.aggregate_interferers(Network(spark, data_dir).placed)
    )


def grid_reports_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct report and serving cell counts per square for a quick traffic map."""
    return sketches.estimate_square_traffic(Network(spark, data_dir).placed)


def carrier_reach_sketches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily sketches per carrier and use them to estimate its square and report counts.

    Only partitions for days present in the input are overwritten, so sketches are retained after
    their source lines are deleted.
    """
    daily_sketches = sketches.build_daily_carrier_sketches(
        Network(spark, data_dir).placed
    )
    # Prefix the day because an empty partition value would be read back as null.
    daily_sketches = daily_sketches.selectExpr("*", "concat('d', folder_day) AS day")
    target = get_output_folder(spark, target, "carrier_reach_sketches")
    sketch_table = PartitionedTable(spark, target, daily_sketches.schema, ("day",))
    sketch_table.replace_partitions(daily_sketches)
    return sketches.estimate_carrier_reach(sketch_table.read())


def weak_coverage_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent weak squares into connected regions to identify coverage holes."""
    return regions.find_weak_regions(Network(spark, data_dir).square_levels)


def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the map into hotspots by hill climbing from each square to a local traffic maximum."""
    return regions.find_hotspots(Network(spark, data_dir).square_levels)
