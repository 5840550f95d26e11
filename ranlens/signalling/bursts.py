"""Failure burst detection by sessionising failures per core node and tracking area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_if, expr

from ranlens.functions.clock import MINUTE_MS
from ranlens.signalling.events import is_attributed, is_success
from ranlens.sources.dataset import EVENT_TABLES

# Maximum gap between consecutive failures in a span, and minimum failure count for a burst.
MAX_GAP_MS = MINUTE_MS
MIN_FAILURES = 5

SERIES_KEY = ("mme_info", "tac")


def build_failure_spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate failures into one span per series and ``MAX_GAP_MS`` time bucket.

    Failures in the same bucket always belong to the same merged span. The number of rows left to
    sort therefore depends on the time range rather than on a node's failure volume.
    """
    event_names_sql = ", ".join(f"'{name.upper()}'" for name in EVENT_TABLES)
    failures = events.filter(is_attributed() & ~is_success()).selectExpr(
        *SERIES_KEY,
        "event_ms AS start_ms",
        "event_ms AS end_ms",
        "1L AS failures",
        f"shiftleft(1, int(array_position(array({event_names_sql}), event_name))) AS procedure_bits",
    )
    return _aggregate_spans(failures, expr(f"start_ms DIV {MAX_GAP_MS}"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or are at most ``MAX_GAP_MS`` apart, preserving the span schema."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", col("start_ms") > prev_max_end + MAX_GAP_MS
    )
    return _aggregate_spans(flagged_spans, count_if("opens").over(series_window))


def filter_bursts(spans: DataFrame) -> DataFrame:
    """Return spans with at least ``MIN_FAILURES`` failures and their failed procedure counts."""
    return spans.filter(col("failures") >= MIN_FAILURES).selectExpr(
        *SERIES_KEY,
        "start_ms",
        "end_ms",
        "failures",
        "bit_count(procedure_bits) AS procedures",
    )


def _aggregate_spans(spans: DataFrame, group_id: Column) -> DataFrame:
    return (
        spans.withColumn("run", group_id)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("failures").alias("failures"),
            bit_or("procedure_bits").alias("procedure_bits"),
        )
        .drop("run")
    )
