"""Forecast a day's hourly attempts per KPI and tracking area.

Each series is modelled as its daily volume times an hourly profile. Most series are too sparse to
estimate their own profile, so it is smoothed hierarchically: each series is shrunk towards its
area, and each area towards the whole network. The fewer the events, the stronger the shrinkage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, get, lit, posexplode

from ranlens.functions.clock import DAY_MS, TimeRange
from ranlens.models.evaluation import Evaluation
from ranlens.signalling.events import decode_events, is_attributed
from ranlens.signalling.kpis import count_kpis
from ranlens.workspace import materialize_measuring

_HOURS = range(24)

# Prior weights: the event count at which an area or series has the same weight as its prior.
_AREA_PRIOR = 50
_SERIES_PRIOR = 1000


def forecast_day(
    raw_events: DataFrame, day_start_ms: int, history_days: int = 4
) -> DataFrame:
    """Return the day's ``actual``, ``forecast`` and ``flat`` mean per series and ``local_hour``.

    Forecasts use only data from the preceding ``history_days`` days.
    """
    period = TimeRange(day_start_ms - history_days * DAY_MS, day_start_ms + DAY_MS)
    events = decode_events(raw_events, period).filter(is_attributed())
    counts = count_kpis(
        events.withColumn("past", col("event_ms") < day_start_ms),
        ["tac", "past", "local_hour"],
    )
    series = counts.groupBy("application", "tac").agg(
        _aggregate_per_hour("sum(if(past AND local_hour = {h}, attempts, 0))").alias(
            "history"
        ),
        _aggregate_per_hour(
            "sum(if(NOT past AND local_hour = {h}, attempts, 0))"
        ).alias("actuals"),
        expr("sum(if(past, attempts, 0)) AS volume"),
    )
    series, network_metrics = materialize_measuring(
        series.filter("volume > 0"),
        shape=_aggregate_per_hour("coalesce(sum(history[{h}]) / sum(volume), 0)"),
    )
    hourly_df = series.select("*", posexplode("history").alias("local_hour", "seen"))
    area_window = Window.partitionBy("tac")
    area_profile = _smoothed_share(
        F.sum("seen").over(area_window.orderBy("local_hour").rangeBetween(0, 0)),
        F.sum("seen").over(area_window),
        get(lit(network_metrics["shape"]), col("local_hour")),
        _AREA_PRIOR,
    )
    series_profile = _smoothed_share(
        col("seen"), col("volume"), area_profile, _SERIES_PRIOR
    )
    return hourly_df.select(
        "application",
        "tac",
        "local_hour",
        expr("actuals[local_hour] AS actual"),
        _poisson_median(series_profile * col("volume") / history_days).alias(
            "forecast"
        ),
        (col("volume") / (24 * history_days)).alias("flat"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> Evaluation:
    """Compute the summed absolute error, using each series' flat mean as the baseline."""
    errors = (
        expr(f"sum(abs(actual - {prediction_col}))")
        for prediction_col in ("forecast", "flat")
    )
    return Evaluation.of(forecasts, "summed absolute error", *errors)


def _aggregate_per_hour(sql_template: str) -> Column:
    return expr(f"array({', '.join(sql_template.format(h=hour) for hour in _HOURS)})")


def _smoothed_share(
    count: Column, total: Column, prior_share: Column, prior_weight: int
) -> Column:
    return (count + prior_share * prior_weight) / (total + prior_weight)


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which minimises the expected absolute error."""
    return floor(mean + 1 / 3).cast("double")
