"""Intermediate DataFrames shared by the plans, built from one directory of input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ranlens.concurrency import run_concurrently
from ranlens.radio import (
    coverage,
    measurements,
    neighbours,
    relations,
    reports,
    serving,
    sites,
)
from ranlens.radio.grid import Grid
from ranlens.signalling import events, kpis
from ranlens.sources.dataset import Dataset
from ranlens.workspace import materialize


class Network:
    """Builds each intermediate result lazily and caches it for the lifetime of this instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.dataset = Dataset(spark, data_dir)

    @cached_property
    def event_rows(self) -> DataFrame:
        return self.dataset.event_rows()

    @cached_property
    def events(self) -> DataFrame:
        return events.decode_events(self.event_rows)

    @cached_property
    def hourly_counts(self) -> DataFrame:
        return kpis.hourly_counts(self.events)

    @cached_property
    def lines(self) -> DataFrame:
        return self.dataset.table("mro_lines")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.dataset.table("site_lte")

    @cached_property
    def grid(self) -> Grid:
        return Grid(self.dataset.table("grid_info"))

    @cached_property
    def sites(self) -> DataFrame:
        return sites.assign_sites_to_grid(self.inventory, self.grid)

    @cached_property
    def current_sites(self) -> DataFrame:
        return sites.current_sites(self.sites)

    @cached_property
    def dated(self) -> DataFrame:
        return measurements.parse_dated_lines(self.lines)

    @cached_property
    def usable(self) -> DataFrame:
        return measurements.parse_usable_lines(self.lines)

    @cached_property
    def placed(self) -> DataFrame:
        return measurements.assign_lines_to_grid(self.lines, self.grid)

    @cached_property
    def stored_lines(self) -> DataFrame:
        """On-grid lines materialized as a typed table, so plans avoid parsing them twice."""
        return materialize(
            self.placed.drop("enb_id", "folder", *measurements.POSITION_FIELDS)
        )

    @cached_property
    def reports(self) -> DataFrame:
        return reports.aggregate_report_rsrp(self.placed)

    @cached_property
    def square_levels(self) -> DataFrame:
        return coverage.square_levels(self.reports)

    @cached_property
    def serving_cells(self) -> DataFrame:
        return serving.serving_cells(serving.aggregate_report_totals(self.placed))

    @cached_property
    def neighbour_signals(self) -> DataFrame:
        return neighbours.neighbour_signals(
            neighbours.lines_to_observations(self.placed)
        )

    @cached_property
    def hearings(self) -> DataFrame:
        """Neighbour observations, materialized because neighbour identification rereads them."""
        return materialize(neighbours.hearings(self.placed))

    @cached_property
    def identified_neighbours(self) -> DataFrame:
        grid = self.grid
        observations, materialized_sites = run_concurrently(
            self.dataset.spark, lambda: self.hearings, lambda: materialize(self.sites)
        )
        signals = neighbours.neighbour_signals(observations)
        return neighbours.identify_neighbours(
            signals, observations, materialized_sites, grid
        )

    @cached_property
    def relations(self) -> DataFrame:
        return relations.build_neighbour_list(self.hearings, self.identified_neighbours)
