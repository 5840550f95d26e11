"""Jobs that archive, update and resalt the event tables without modifying their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranlens.concurrency import run_concurrently
from ranlens.functions import row_keys
from ranlens.functions.clock import TimeRange
from ranlens.signalling.events import (
    TRIGGER_COLUMN,
    decode_events,
    resalt,
    with_date_as_text,
)
from ranlens.signalling.puts import merge_puts
from ranlens.sources.tables import overwrite_table

ARCHIVE_COLUMNS = (
    "event_name",
    "row_key",
    "salt",
    "event_ms",
    "hour_ms",
    "local_date",
    "local_hour",
    "mme_info",
    "tac",
    "result",
    TRIGGER_COLUMN,
    "written_ms",
)


def archive_events(event_rows: DataFrame, target: str, rejects_path: str) -> DataFrame:
    """Overwrite and return the typed archive, writing non-event rows to ``rejects_path``.

    Events are not shuffled: the tables are sorted by key, so each task covers only a few days.
    """
    events = decode_events(event_rows).select(*ARCHIVE_COLUMNS)
    rejected = event_rows.filter(~row_keys.is_event_key("row_key")).hint("rebalance")
    archived, _ = run_concurrently(
        event_rows.sparkSession,
        lambda: overwrite_table(events, target, ["event_name", "local_date"]),
        lambda: overwrite_table(rejected, rejects_path),
    )
    return with_date_as_text(archived)


def apply_puts(event_rows: DataFrame, puts: DataFrame, target: str) -> DataFrame:
    """Merge the pending puts, then write and return the events partitioned by event name."""
    return overwrite_table(merge_puts(event_rows, puts), target, ["event_name"])


def resalt_events(event_rows: DataFrame, target: str) -> DataFrame:
    """Deduplicate and uniformly resalt events, write them sorted by key, and return the table."""
    return overwrite_table(
        resalt(decode_events(event_rows)), target, ["event_name", "salt"]
    )


def read_resalted_events(
    spark: SparkSession, path: str, time_range: TimeRange
) -> DataFrame:
    """Read the events in ``time_range`` from a table written by :func:`resalt_events`."""
    return spark.read.parquet(path).filter(
        row_keys.key_in_time_range("new_key", time_range)
    )
