"""ML model plans. Those with a holdout set log their error metrics and save them to ``target``."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from ranlens.functions.clock import epoch_ms
from ranlens.models import failure_factors, forecast, positioning, profiles, propagation
from ranlens.plans.network import Network
from ranlens.plans.targets import get_output_folder
from ranlens.sources.tables import overwrite_table

# Default training cutoff: data from this day onwards is excluded from training.
EXAMPLE_DAY = date(2018, 11, 6)


def report_position_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date = EXAMPLE_DAY,
) -> DataFrame:
    """Train on geolocated reports before ``day`` and predict the positions of all other reports."""
    network = Network(spark, data_dir)
    target = get_output_folder(spark, target, "report_position_model")
    fingerprints = overwrite_table(
        positioning.build_fingerprints(network.lines, network.grid),
        f"{target}/fingerprints",
    )
    is_training = positioning.is_training(f"{day:%Y%m%d}")
    model = overwrite_table(
        positioning.train(fingerprints.filter(is_training)), f"{target}/model"
    )
    predictions = positioning.predict(fingerprints.filter(~is_training), model)
    predictions = overwrite_table(predictions, f"{target}/located")
    positioning.evaluate(predictions, model).report(spark, target)
    return predictions.selectExpr(
        "ecgi",
        "reportid",
        "true_longitude IS NOT NULL AS held_out",
        "longitude",
        "latitude",
    )


def coverage_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict signal strength for every grid square, including those far from any report."""
    network = Network(spark, data_dir)
    target = get_output_folder(spark, target, "coverage_model")
    predictions = propagation.predict_coverage(
        network.square_levels, network.sites, network.grid
    )
    predictions = overwrite_table(predictions, f"{target}/squares")
    propagation.evaluate(predictions).report(spark, target)
    return predictions


def kpi_load_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date = EXAMPLE_DAY,
) -> DataFrame:
    """Forecast hourly attempts per KPI and area for ``day`` from the previous four days."""
    event_rows = Network(spark, data_dir).event_rows
    target = get_output_folder(spark, target, "kpi_load_forecast")
    hourly_forecasts = forecast.forecast_day(
        event_rows, epoch_ms(datetime.combine(day, time()))
    )
    hourly_forecasts = overwrite_table(hourly_forecasts, f"{target}/hours")
    forecast.evaluate_forecasts(hourly_forecasts).report(spark, target)
    return hourly_forecasts.drop("flat")


def area_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracking areas by daily traffic profile, e.g. office, residential or commuter."""
    return profiles.cluster_profiles(
        profiles.build_daily_profiles(Network(spark, data_dir).events)
    )


def failure_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of procedure, core node, tracking area and hour on failure odds."""
    return failure_factors.fit_failure_effects(Network(spark, data_dir).events)
