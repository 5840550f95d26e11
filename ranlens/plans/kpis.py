"""Plans that build and analyse the KPI table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ranlens.functions.clock import (
    LOCAL_ZONE,
    format_hour_labels,
    get_last_complete_hour,
)
from ranlens.jobs import kpi_table
from ranlens.plans.network import Network
from ranlens.plans.targets import get_output_folder
from ranlens.signalling import kpis, trends
from ranlens.sources.csv_files import export_csv
from ranlens.sources.stores import trial_store
from ranlens.workspace import materialize

# Default run timestamp for the single-hour plans.
EXAMPLE_CLOCK = datetime(2018, 11, 5, 10, 5, tzinfo=LOCAL_ZONE)


def hourly_kpi_job(
    spark: SparkSession, data_dir: str, clock: datetime = EXAMPLE_CLOCK
) -> DataFrame:
    """Run the hourly KPI job against an empty temporary table and return the appended rows."""
    with trial_store(spark) as store:
        kpi_table.append_last_hour(
            Network(spark, data_dir).event_rows, clock, store, "kpis"
        )
        return materialize(store.read(spark, "kpis"))


def kpi_stored_hour(
    spark: SparkSession, data_dir: str, clock: datetime = EXAMPLE_CLOCK
) -> DataFrame:
    """Compute KPIs for the last complete hour, selecting events by stored labels, not row keys."""
    labels = format_hour_labels(get_last_complete_hour(clock).start_ms)
    return kpis.to_kpi_table_rows(
        kpis.count_labelled_hour(Network(spark, data_dir).event_rows, *labels)
    )


def kpi_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the KPI table for every hour that has events and return it."""
    event_rows = Network(spark, data_dir).event_rows
    return kpi_table.backfill(
        event_rows, get_output_folder(spark, target, "kpi_backfill")
    )


def kpi_late_restatement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the KPIs as of each hourly run, then upsert corrections for late-arriving events."""
    event_rows = Network(spark, data_dir).event_rows
    target = get_output_folder(spark, target, "kpi_late_restatement")
    kpi_table.publish_on_time_kpis(event_rows, target)
    return kpi_table.upsert_late_kpis(event_rows, target)


def kpi_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the KPI rows for all hours to a single CSV file and return its contents."""
    kpi_rows = kpis.to_kpi_table_rows(
        kpis.with_hour_labels(Network(spark, data_dir).hourly_counts)
    )
    target = get_output_folder(spark, target, "kpi_csv_export")
    return export_csv(kpi_rows, f"{target}/kpis.csv")


def kpi_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly success rates per KPI, node and area, including groups with no successes."""
    return kpis.compute_success_rates(Network(spark, data_dir).hourly_counts)


def kpi_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily KPI totals per node and area, per node, per area and network-wide."""
    return trends.compute_daily_rollup(Network(spark, data_dir).hourly_counts)


def kpi_worst_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten worst tracking areas per day and KPI, with how long each has been listed."""
    return trends.rank_worst_areas(Network(spark, data_dir).events)


def kpi_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each core node's busiest 60-minute window per day and its success rate in that window."""
    return trends.find_busy_hours(Network(spark, data_dir).events)


def kpi_degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when an area's success rate falls far below its trailing 24-hour baseline."""
    return trends.detect_degradation(Network(spark, data_dir).events)


def kpi_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours with high failure rates into outage episodes, with recovery times."""
    return trends.find_outage_episodes(Network(spark, data_dir).hourly_counts)


def kpi_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily procedure failure causes per core node, alongside network-wide figures."""
    return trends.summarise_failure_causes(Network(spark, data_dir).events)
