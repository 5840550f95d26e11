"""Tests for model fitting and for leakage of test data into training."""

import math
import random
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from ranlens.functions.clock import epoch_ms
from ranlens.functions.row_keys import extract_event_time
from ranlens.models import failure_factors, forecast, positioning, profiles, propagation
from ranlens.plans.network import Network
from ranlens.radio.grid import Grid
from ranlens.workspace import materialize
from tests import builders
from tests.builders import make_measurement
from tests.support import (
    assert_same_rows,
    create_input_df,
    collect_sorted_rows,
    count_shuffled_rows,
)


def test_forecast_ignores_events_from_forecast_day(spark, messy_folder):
    events_df = Network(spark, messy_folder).event_rows
    start_ms = epoch_ms(datetime(2018, 11, 6))
    history_df = events_df.filter(extract_event_time("row_key") < start_ms)

    with_day_df, without_day_df = (
        forecast.forecast_day(df, start_ms) for df in (events_df, history_df)
    )

    assert_same_rows(with_day_df.drop("actual"), without_day_df.drop("actual"))


def test_predicted_coverage_ignores_rsrp_of_held_out_squares(spark):
    grid = Grid(create_input_df(spark, "grid_info", builders.grid(width=9, height=9)))
    rsrp_df = grid.squares().selectExpr("*", "-80D - xIndex - id % 7 AS mean_rsrp")
    is_held_out = expr("(xIndex + 2 * yIndex) % 5 = 0")
    perturbed_df = rsrp_df.withColumn(
        "mean_rsrp", when(is_held_out, -50.0).otherwise(rsrp_df.mean_rsrp)
    )
    sites_df = grid.squares().filter("id = 11")

    before_df, after_df = (
        propagation.predict_coverage(df, sites_df, grid)
        for df in (rsrp_df, perturbed_df)
    )

    assert_same_rows(before_df.drop("measured_rsrp"), after_df.drop("measured_rsrp"))


def test_positioning_uses_fingerprint_and_ignores_reported_position(spark):
    grid = Grid(create_input_df(spark, "grid_info", builders.grid(width=9, height=3)))
    lines = [
        *(
            make_measurement(reportid=f"west {n}", LteNcPci=2, UELongitude=1.5)
            for n in range(9)
        ),
        *(
            make_measurement(reportid=f"east {n}", LteNcPci=3, UELongitude=8.5)
            for n in range(9)
        ),
        make_measurement(reportid="lost", LteNcPci=3, UELongitude="NIL"),
        make_measurement(
            "2018110600", reportid="misleading", LteNcPci=3, UELongitude=1.5
        ),
    ]
    reports_df = materialize(
        positioning.build_fingerprints(create_input_df(spark, "mro_lines", lines), grid)
    )
    is_train = positioning.is_training("20181106")

    predictions_df = positioning.predict(
        reports_df.filter(~is_train), positioning.train(reports_df.filter(is_train))
    )

    longitudes = dict(
        collect_sorted_rows(predictions_df.select("reportid", F.round("longitude", 9)))
    )
    assert longitudes["lost"] == longitudes["misleading"] > 8


def test_positioning_shuffles_one_row_per_report_and_handles_skewed_cells(spark):
    num_cells = 50 * spark.sparkContext.defaultParallelism
    train_df = spark.range(2 * num_cells).selectExpr(
        "string(id DIV 2) AS ecgi",
        "string(id) AS reportid",
        "double(id % 2) AS true_longitude",
        "3D AS true_latitude",
        "sequence(0L, if(id % 2 = 0, -9L, 9L)) AS clues",
    )
    train_df = materialize(train_df)
    repeat_expr = f"explode(sequence(1, if(ecgi = '0', {num_cells // 10}, 3))) AS time"
    test_df = materialize(train_df.selectExpr("*", repeat_expr))

    model_df = positioning.train(train_df)
    predictions_df = positioning.predict(test_df, materialize(model_df))

    shared_weight = (0.375 + 1e-8) ** -2
    unique_weight = 9 * (0.25 + 1e-8) ** -2
    errors_df = predictions_df.selectExpr("abs(longitude - true_longitude)", "latitude")
    assert_same_rows(
        errors_df,
        [(0.5 * shared_weight / (shared_weight + unique_weight), 3.0)]
        * test_df.count(),
    )
    assert count_shuffled_rows(model_df) == train_df.count()
    assert count_shuffled_rows(predictions_df) <= test_df.count() + model_df.count()


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark):
    area_profiles = [
        ("night", [0.1, 0.9]),
        ("day", [0.9, 0.1]),
        ("also day", [0.9, 0.1]),
    ]
    profiles_df = spark.createDataFrame(
        area_profiles, "tac string, shares array<double>"
    )

    clusters_df = profiles.cluster_profiles(profiles_df)

    assert_same_rows(
        clusters_df, [("day", 0, 0.0), ("also day", 0, 0.0), ("night", 1, 0.0)]
    )


def test_loss_is_comparable_when_areas_exceed_common_terms_limit(spark):
    rng, events = random.Random(5), []
    for _ in range(3000):
        area = rng.randrange(20)
        result = (
            "REJECT" if rng.random() < (0.7 if area % 4 == 0 else 0.1) else "SUCCESS"
        )
        events.append(
            (rng.choice("ab"), rng.choice("mn"), str(area), rng.choice("89"), result)
        )
    events_df = spark.createDataFrame(events, [*failure_factors.FACTORS, "result"])

    def compute_loss(effects_df):
        effects = {
            (row.factor, row.factor_value): row.effect for row in effects_df.collect()
        }
        intercept = effects.pop(("intercept", ""))
        loss = sum(effect**2 for effect in effects.values()) / 2
        for *values, result in events:
            log_odds = intercept + sum(
                map(effects.get, zip(failure_factors.FACTORS, values))
            )
            loss += math.log1p(math.exp(log_odds if result == "SUCCESS" else -log_odds))
        return loss

    fitted_df = failure_factors.fit_failure_effects(events_df, common_terms=8)

    assert compute_loss(fitted_df) <= 1.002 * compute_loss(
        failure_factors.fit_failure_effects(events_df)
    )
