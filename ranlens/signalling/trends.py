"""Time series analysis of the signalling KPIs.

Events are aggregated before window functions are applied, so a window partition holds one row per
hour or day of a single series, regardless of traffic volume.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    expr,
    row_number,
    when,
)

from ranlens.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    floor_time,
    local_date,
    local_hour,
)
from ranlens.signalling.events import (
    RESULTS,
    SUCCESS,
    is_attributed,
    is_success,
    with_date_as_text,
)
from ranlens.signalling.kpis import count_kpis

_QUARTER_HOUR_MS = 15 * MINUTE_MS


def compute_daily_rollup(hourly_counts: DataFrame) -> DataFrame:
    """Compute daily totals per KPI at the 'node_area', 'node', 'area' and 'network' grains."""
    daily_keys = ["local_date", "application"]
    grouping_sets = [
        [*daily_keys, "mme_info", "tac"],
        [*daily_keys, "mme_info"],
        [*daily_keys, "tac"],
        daily_keys,
    ]
    return (
        hourly_counts.withColumns(
            {"local_date": local_date("hour_ms"), "hour": local_hour("hour_ms")}
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr(
                "array('node_area', 'node', 'area', 'network')[int(grouping_id())] AS grain"
            ),
            F.sum("attempts").alias("attempts"),
            F.sum("successes").alias("successes"),
            expr("bigint(bit_count(bit_or(shiftleft(1, hour)))) AS active_hours"),
        )
        .selectExpr(
            *daily_keys,
            "grain",
            "mme_info",
            "tac",
            "attempts",
            "successes",
            "successes / attempts AS success_rate",
            "active_hours",
        )
    )


def rank_worst_areas(
    events: DataFrame, top_n: int = 10, min_attempts: int = 20
) -> DataFrame:
    """Rank the worst tracking areas per day and KPI, counting consecutive days in the ranking."""
    rank_window = Window.partitionBy("local_date", "application")
    rank_window = rank_window.orderBy("success_rate", desc("attempts"), "tac")
    area_window = Window.partitionBy("application", "tac").orderBy("local_date")
    streak_window = Window.partitionBy("application", "tac", "streak").orderBy(
        "local_date"
    )
    return (
        count_kpis(events.filter(is_attributed()), ["local_date", "tac"])
        .filter(f"attempts >= {min_attempts} AND successes < attempts")
        .withColumn("success_rate", expr("successes / attempts"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("streak", date_sub("local_date", row_number().over(area_window)))
        .select(
            "local_date",
            "application",
            "place",
            "tac",
            "attempts",
            "successes",
            "success_rate",
            row_number().over(streak_window).alias("days_listed"),
        )
        .transform(with_date_as_text)
    )


def summarise_failure_causes(events: DataFrame) -> DataFrame:
    """Compute node-level and network-wide failure rates per day, KPI, node and ``cause``.

    A rate that is high on only one node indicates a problem with that node; one that is high
    everywhere does not. Null or unrecognised results are classified as 'OTHER'.
    """
    daily_keys = ["local_date", "application"]
    cause = when(col("result").isin(*RESULTS), col("result")).otherwise("OTHER")
    classified = events.filter(is_attributed()).withColumn("cause", cause)

    def sum_attempts(*keys: str) -> Column:
        return F.sum("attempts").over(Window.partitionBy(*daily_keys, *keys))

    return (
        count_kpis(classified, ["local_date", "mme_info", "cause"])
        .select(
            *daily_keys,
            "mme_info",
            "cause",
            col("attempts").alias("failures"),
            (sum_attempts("cause") / sum_attempts()).alias("network_share"),
            (col("attempts") / sum_attempts("mme_info")).alias("node_share"),
        )
        .filter(col("cause") != SUCCESS)
        .transform(with_date_as_text)
    )


def find_busy_hours(events: DataFrame) -> DataFrame:
    """Find each core node's busiest 60-minute window within each day, sliding by 15 minutes."""
    node_day_window = Window.partitionBy("mme_info", "local_date")
    window_starts_sql = f"sequence(quarter_ms - {HOUR_MS - _QUARTER_HOUR_MS}, quarter_ms, {_QUARTER_HOUR_MS})"
    return (
        events.filter("mme_info IS NOT NULL")
        .groupBy(
            "mme_info", floor_time("event_ms", _QUARTER_HOUR_MS).alias("quarter_ms")
        )
        .agg(count("*").alias("n"), count_if(is_success()).alias("successes"))
        .withColumn("local_date", local_date("quarter_ms"))
        .withColumn("day_events", F.sum("n").over(node_day_window))
        .selectExpr("*", f"explode({window_starts_sql}) AS start_ms")
        .filter(local_date("start_ms") == local_date(f"start_ms + {HOUR_MS - 1}"))
        .groupBy("mme_info", "local_date", "day_events", "start_ms")
        .agg(
            F.sum("n").alias("busy_events"),
            expr("sum(successes) / sum(n) AS success_rate"),
        )
        .withColumn(
            "place",
            row_number().over(node_day_window.orderBy(desc("busy_events"), "start_ms")),
        )
        .filter("place = 1")
        .drop("place")
    )


def detect_degradation(
    events: DataFrame,
    drop_threshold: Fraction = Fraction(1, 5),
    min_attempts: int = 5,
    min_baseline_attempts: int = 20,
) -> DataFrame:
    """Find hours where an area's success rate is more than ``drop_threshold`` below its baseline.

    The baseline covers the preceding 24 hours. Rates are compared as exact fractions, so a drop
    equal to the threshold does not trigger an alert.
    """
    baseline_window = Window.partitionBy("application", "tac").orderBy("hour_ms")
    baseline_window = baseline_window.rangeBetween(-24 * HOUR_MS, -1)

    def multiply_sql(a: str, b: str) -> str:
        return f"CAST({a} AS DECIMAL(16)) * CAST({b} AS DECIMAL(16))"

    drop_numerator_sql = f"{multiply_sql('base_successes', 'attempts')} - {multiply_sql('successes', 'base_attempts')}"
    return (
        count_kpis(events.filter(is_attributed()), ["hour_ms", "tac"])
        .select(
            "hour_ms",
            "application",
            "tac",
            "attempts",
            "successes",
            F.sum("attempts").over(baseline_window).alias("base_attempts"),
            F.sum("successes").over(baseline_window).alias("base_successes"),
        )
        .filter(
            f"attempts >= {min_attempts} AND base_attempts >= {min_baseline_attempts}"
        )
        .filter(
            f"({drop_numerator_sql}) * {drop_threshold.denominator} > "
            f"{multiply_sql('attempts', 'base_attempts')} * {drop_threshold.numerator}"
        )
        .withColumn(
            "rate_drop", expr("base_successes / base_attempts - successes / attempts")
        )
    )


def find_outage_episodes(hourly_counts: DataFrame, min_hours: int = 2) -> DataFrame:
    """Find runs of consecutive hours with a success rate below 50%, and their recovery times."""
    series_keys = ("application", "mme_info", "tac")
    # In descending time order, the next healthy hour can be computed as a running minimum.
    descending_window = Window.partitionBy(*series_keys).orderBy(desc("hour_ms"))
    return (
        hourly_counts.withColumn("bad", expr("2 * successes < attempts"))
        .withColumn(
            "recovered_ms",
            F.min(expr("if(bad, NULL, hour_ms)")).over(descending_window),
        )
        .filter("bad")
        .withColumn(
            "episode",
            expr(f"hour_ms DIV {HOUR_MS}") + row_number().over(descending_window),
        )
        .groupBy(*series_keys, "episode")
        .agg(
            F.min("hour_ms").alias("start_ms"),
            count("*").alias("hour_count"),
            F.sum("attempts").alias("attempts"),
            expr("sum(attempts - successes) AS failures"),
            F.min("recovered_ms").alias("recovered_ms"),
        )
        .filter(col("hour_count") >= min_hours)
        .drop("episode")
    )
