"""Predict signal strength per grid square from a log-distance trend and interpolated residuals.

The trend is a linear regression on the log distance to the nearest site. Residuals from measured
squares are interpolated to nearby squares by inverse-distance weighting (IDW). The correction
decays with distance, so squares far from any report use the trend alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, sqrt

from ranlens.models.evaluation import Evaluation
from ranlens.operators.proximity import join_nearest
from ranlens.radio.coverage import compute_idw_sums
from ranlens.radio.grid import SQUARE_COLUMNS, Grid
from ranlens.radio.sites import to_proximity_targets
from ranlens.workspace import materialize_measuring

_NEIGHBOUR_RADIUS = 2

# Weight of the trend in the IDW correction; an adjacent measured square has weight 1.
_TREND_WEIGHT = 0.5

# Hold out a fifth of the squares for testing, with no two of them adjacent.
_SQUARE_KIND_SQL = """
    CASE WHEN mean_rsrp IS NULL THEN 'unmeasured'
         WHEN (xIndex + 2L * yIndex) % 5 = 0 THEN 'test'
         ELSE 'train' END AS square_kind
"""


def predict_coverage(
    signal_levels: DataFrame, sites: DataFrame, grid: Grid
) -> DataFrame:
    """Return every square with its ``square_kind``, ``measured_rsrp`` and ``predicted_rsrp``."""
    site_locations = to_proximity_targets(sites, "id AS site_square").distinct()
    nearest_sites = join_nearest(
        grid.squares(), site_locations, tie_break=col("site_square"), side=grid.side
    )
    squares = nearest_sites.join(
        signal_levels.select("id", "mean_rsrp"), "id", "left"
    ).selectExpr(
        *SQUARE_COLUMNS,
        _SQUARE_KIND_SQL,
        "mean_rsrp AS measured_rsrp",
        "log10(coalesce(distance2, 0) + 0.25D) / 2 AS log_distance",
    )
    # Exclude outliers far outside a handset's reporting range, which would distort the fit.
    training_filter = "square_kind = 'train' AND abs(measured_rsrp) < 1000"
    squares, coefficients = materialize_measuring(
        squares.withColumn(
            "known", expr(f"if({training_filter}, measured_rsrp, NULL)")
        ),
        slope=expr("coalesce(regr_slope(known, log_distance), 0)"),
        intercept=expr(
            "coalesce(regr_intercept(known, log_distance), avg(known), -140)"
        ),
    )
    trend = (
        f"({coefficients['intercept']!r}D + {coefficients['slope']!r}D * log_distance)"
    )
    corrections = compute_idw_sums(
        squares.filter("known IS NOT NULL"), f"(known - {trend})", _NEIGHBOUR_RADIUS
    )
    return squares.join(corrections, ["xIndex", "yIndex"], "left").selectExpr(
        *SQUARE_COLUMNS,
        "square_kind",
        "measured_rsrp",
        f"{trend} + coalesce(weighted_sum / (weight + {_TREND_WEIGHT}), 0) AS predicted_rsrp",
    )


def evaluate(predictions: DataFrame) -> Evaluation:
    """Compare the RMSE on test squares to a baseline that predicts the training mean."""
    train_mean = (
        predictions.filter("square_kind = 'train'").agg(avg("measured_rsrp")).first()[0]
    )
    errors = (
        sqrt(avg(F.pow(col("measured_rsrp") - estimate, 2)))
        for estimate in (col("predicted_rsrp"), lit(train_mean or 0.0))
    )
    return Evaluation.of(
        predictions.filter("square_kind = 'test'"), "RMS error in dB", *errors
    )
