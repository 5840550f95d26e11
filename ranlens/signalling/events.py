"""Signalling events: rows of the four event tables whose row key has a salt and a timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from ranlens.functions import row_keys
from ranlens.functions.clock import (
    HOUR_MS,
    TimeRange,
    floor_time,
    local_day,
    local_hour,
)
from ranlens.functions.text import extract_tracking_area_code

# Valid procedure results.
SUCCESS = "SUCCESS"
RESULTS = (SUCCESS, "REJECT", "ABORT", "IGNORE")

# Value columns in the event store. Only service requests have a trigger.
TRIGGER_COLUMN = "l_service_req_trigger"
VALUE_COLUMNS = ("date_id", "hour_id", "tai", "mme_info", "result", TRIGGER_COLUMN)
SERVICE_REQUEST = "L_SERVICE_REQUEST"

# The hourly KPI job starts five minutes after the end of the hour it processes.
RUN_DELAY_MS = HOUR_MS + 5 * 60_000


def decode_rows(rows: DataFrame) -> DataFrame:
    """Add ``tac`` and the parsed row key fields; the key fields are null for non-event rows."""
    is_event = row_keys.is_event_key("row_key")
    return _with_time_columns(
        rows.withColumns({n: when(is_event, c) for n, c in _key_parts().items()})
    )


def decode_events(rows: DataFrame, time_range: TimeRange | None = None) -> DataFrame:
    """Return events with ``tac`` and parsed row key fields, optionally within ``time_range``."""
    if time_range:
        rows = rows.filter(row_keys.key_in_time_range("row_key", time_range))
    return _with_time_columns(
        rows.filter(row_keys.is_event_key("row_key")).withColumns(_key_parts())
    )


def with_date_as_text(rows: DataFrame) -> DataFrame:
    """Cast ``local_date`` to a string in the output format, ``yyyy-MM-dd``."""
    return rows.withColumn("local_date", col("local_date").cast("string"))


def is_success() -> Column:
    """Check whether ``result`` equals ``SUCCESS``, using null-safe equality."""
    return col("result").eqNullSafe(SUCCESS)


def is_attributed() -> Column:
    """Check whether both the core node and the tracking area are non-null."""
    return expr("mme_info IS NOT NULL AND tac IS NOT NULL")


def is_late() -> Column:
    """Check whether an event was written at or after the start of the KPI job for its hour."""
    return expr(f"written_ms >= hour_ms + {RUN_DELAY_MS}")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events across redeliveries and salts, keeping the earliest write."""
    # The timestamps are redundant in the key, but leading with one resolves most sort comparisons.
    dedup_keys = ("event_ms", "event_name", "key_tail", "hour_ms")
    delivery = struct(
        "written_ms", "row_key", "mme_info", "tac", "result", TRIGGER_COLUMN
    )
    return (
        events.groupBy(*dedup_keys)
        .agg(F.min(delivery).alias("first"))
        .select(*dedup_keys, "first.*")
    )


def resalt(events: DataFrame) -> DataFrame:
    """Keep the latest delivery of each event and assign it a uniformly salted ``new_key``.

    A single range shuffle both co-locates duplicate deliveries and produces evenly sized
    partitions in key order.
    """
    partition_keys = ("event_name", "salt", "new_key")
    delivery = struct("written_ms", col("row_key").alias("old_key"), *VALUE_COLUMNS)
    return (
        events.withColumn("salt", row_keys.compute_uniform_salt("key_tail"))
        .withColumn("new_key", row_keys.build_salted_key("salt", "key_tail"))
        .repartitionByRange(*partition_keys)
        .groupBy(*partition_keys)
        .agg(count("*").alias("deliveries"), F.max(delivery).alias("last"))
        .select(*partition_keys, "deliveries", "last.*")
        .withColumns(
            {
                "key_tail": row_keys.extract_unsalted_key("new_key"),
                "event_ms": row_keys.extract_event_time("new_key"),
            }
        )
        .sortWithinPartitions(*partition_keys)
    )


def _key_parts() -> dict[str, Column]:
    return {
        "salt": row_keys.extract_salt("row_key"),
        "key_tail": row_keys.extract_unsalted_key("row_key"),
        "event_ms": row_keys.extract_event_time("row_key"),
    }


def _with_time_columns(rows: DataFrame) -> DataFrame:
    """Add the derived time columns and ``tac``.

    ``local_date`` stays a date because formatting it costs more than decoding the rest of an event.
    """
    return rows.withColumns(
        {
            "hour_ms": floor_time("event_ms", HOUR_MS),
            "local_date": local_day("event_ms"),
            "local_hour": local_hour("event_ms"),
            "tac": extract_tracking_area_code("tai"),
        }
    )
