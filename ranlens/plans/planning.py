"""Network planning: area scorecards, site selection, and PCI and tracking area replanning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranlens.plans.network import Network
from ranlens.radio import areas, codes, regions
from ranlens.signalling.events import decode_events


def area_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracking area's five KPIs and coverage, to distinguish radio and core faults."""
    network = Network(spark, data_dir)
    return areas.build_scorecard(network.events, network.reports, network.current_sites)


def new_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten new small-cell sites, each covering the most remaining weak reports."""
    return regions.choose_new_sites(Network(spark, data_dir).square_levels)


def pci_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign PCIs so that no related cells on the same carrier share one."""
    network = Network(spark, data_dir)
    return codes.replan_pcis(network.current_sites, network.relations)


def tracking_area_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup cells into contiguous areas of balanced paging load, cutting few neighbour links."""
    network = Network(spark, data_dir)
    events = decode_events(network.dataset.event_rows(["l_service_request", "l_tau"]))
    cell_loads = areas.estimate_cell_loads(
        events, network.hearings, network.current_sites
    )
    return areas.replan_areas(cell_loads, network.relations)
