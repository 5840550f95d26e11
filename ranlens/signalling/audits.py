"""Data quality checks for the event tables: salt skew, invalid rows, write lag and feed gaps."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lead

from ranlens.functions.clock import HOUR_MS
from ranlens.operators.ordering import sliced_running_totals, value_at_quantile
from ranlens.signalling.events import (
    RESULTS,
    decode_rows,
    is_attributed,
    is_late,
    with_date_as_text,
)
from ranlens.workspace import materialize


def count_rows_by_salt(rows: DataFrame) -> DataFrame:
    """Count rows per table and salt; non-event rows are counted under a null salt."""
    return (
        decode_rows(rows)
        .groupBy("event_name", "salt", "hour_ms")
        .count()
        .groupBy("event_name", "salt")
        .agg(F.sum("count").alias("row_count"), F.max("count").alias("peak"))
        .withColumn(
            "table_rows", F.sum("row_count").over(Window.partitionBy("event_name"))
        )
        .selectExpr(
            "* EXCEPT (peak)",
            "row_count / table_rows AS table_share",
            "nvl2(salt, peak, NULL) AS peak_hour_rows",
        )
    )


def count_quality_issues(rows: DataFrame) -> DataFrame:
    """Count issues per table and day that cause missing, duplicated or misattributed KPI rows."""
    labels_match_sql = (
        "date_id <=> string(local_date) AND hour_id <=> string(local_hour)"
    )
    return (
        decode_rows(rows)
        .groupBy("event_name", "local_date")
        .agg(
            count("*").alias("row_count"),
            count_if(~is_attributed()).alias("null_keys"),
            (count("*") - count_if(col("result").isin(*RESULTS))).alias("odd_results"),
            expr(
                f"count_if(event_ms IS NOT NULL AND NOT ({labels_match_sql})) AS wrong_labels"
            ),
            count_if(is_late()).alias("late_rows"),
            expr("count(key_tail) - count(DISTINCT key_tail) AS redelivered"),
        )
        .transform(with_date_as_text)
    )


def compute_write_lag_percentiles(events: DataFrame) -> DataFrame:
    """Compute p50, p95, p99 and maximum write lag per table and day, rounded up to whole seconds.

    Each percentile is how long a job must wait after event time to see that share of the events.
    """
    lag = expr("ceil((double(written_ms) - event_ms) / 1000) AS lag_s")
    group_keys = ["event_name", "local_date"]
    histogram = events.groupBy(*group_keys, lag).agg(count("*").alias("n"))
    percentiles = (
        value_at_quantile("lag_s", Fraction(p, 100)).alias(f"p{p}_lag_s")
        for p in (50, 95, 99)
    )
    return (
        sliced_running_totals(histogram, group_keys, ["lag_s"], col("n"))
        .groupBy(group_keys)
        .agg(
            F.sum("n").alias("event_count"),
            *percentiles,
            F.max("lag_s").alias("max_lag_s"),
        )
        .transform(with_date_as_text)
    )


def find_feed_gaps(events: DataFrame) -> DataFrame:
    """Find gaps between active hours for nodes seen in at least half of all hours with data."""
    attributed = events.filter("mme_info IS NOT NULL")
    active_hours = materialize(attributed.groupBy("mme_info", "hour_ms").count())
    network_hours = active_hours.agg(count_distinct("hour_ms")).first()[0]
    node_window = Window.partitionBy("mme_info")
    return (
        active_hours.withColumns(
            {
                "end_ms": lead("hour_ms").over(node_window.orderBy("hour_ms")),
                "node_hours": count("*").over(node_window),
            }
        )
        .filter(f"2 * node_hours >= {network_hours} AND end_ms - hour_ms > {HOUR_MS}")
        .selectExpr(
            "mme_info",
            f"hour_ms + {HOUR_MS} AS start_ms",
            "end_ms",
            f"(end_ms - hour_ms) DIV {HOUR_MS} - 1 AS silent_hours",
            "count AS events_before",
        )
    )
