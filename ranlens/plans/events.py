"""Maintenance and data quality plans for the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranlens.jobs import event_store
from ranlens.plans.network import Network
from ranlens.plans.targets import get_output_folder
from ranlens.signalling import audits, puts
from ranlens.sources.dataset import Dataset


def event_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the four event tables to one typed archive, partitioned by table and day."""
    event_rows = Dataset(spark, data_dir).event_rows()
    target = get_output_folder(spark, target, "event_archive")
    return event_store.archive_events(
        event_rows, f"{target}/events", f"{target}/strays"
    )


def event_puts_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log of versioned column writes into the string rows visible to store readers."""
    return puts.decode_puts(Dataset(spark, data_dir).table("event_puts"))


def event_puts_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the event tables with all pending puts and deletes applied (last write wins)."""
    dataset = Dataset(spark, data_dir)
    target = get_output_folder(spark, target, "event_puts_merge")
    merged = event_store.apply_puts(
        dataset.event_rows(), dataset.table("event_puts"), target
    )
    return merged.drop("written_ms")


def event_salted_rewrite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the events with evenly distributed salts and return their old and new row keys."""
    event_rows = Dataset(spark, data_dir).event_rows()
    resalted = event_store.resalt_events(
        event_rows, get_output_folder(spark, target, "event_salted_rewrite")
    )
    return resalted.select(
        "event_name", "key_tail", "event_ms", "deliveries", "old_key", "salt", "new_key"
    )


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each event table's rows by salt to validate loads and find hot key ranges."""
    return audits.count_rows_by_salt(Dataset(spark, data_dir).event_rows())


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues that cause missing, duplicate or wrong-hour KPI rows, per table and day."""
    return audits.count_quality_issues(Dataset(spark, data_dir).event_rows())


def event_write_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event write lag percentiles, for choosing batch delays and streaming watermarks."""
    return audits.compute_write_lag_percentiles(Network(spark, data_dir).events)


def event_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours in which a normally active core node delivered no events."""
    return audits.find_feed_gaps(Network(spark, data_dir).events)
