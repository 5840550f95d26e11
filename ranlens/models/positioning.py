"""Estimate report positions by RF fingerprinting.

Each report yields hashed features (the ``clues`` column): the serving cell's signal level, the
detected neighbours, and their levels relative to the serving cell. The model stores the mean
position and variance for each cell and feature. A prediction is the weighted mean of a report's
feature positions, with low-variance features weighted most. Training is an aggregation and
prediction a lookup, so the model is a table and can be of any size.

A report has many features, so both steps repartition by cell before exploding them. To avoid skew,
hot cells are exploded first and shuffled by feature instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    percentile_approx,
    struct,
    var_pop,
    when,
)

from ranlens.functions.geometry import great_circle_m
from ranlens.functions.text import is_id_present
from ranlens.models.evaluation import Evaluation
from ranlens.operators.lookup import join_lookup
from ranlens.radio import measurements
from ranlens.radio.grid import Grid
from ranlens.workspace import materialize

REPORT_KEY = ["ecgi", "reportid"]

_BAND_WIDTH_DB = 6
_COORDINATES = ("longitude", "latitude")

# Every report has this feature, so its mean position is the cell centroid.
_CELL_PRIOR_FEATURE = 0

# Feature variance is shrunk towards the cell variance, which is weighted as this many reports.
_PRIOR_REPORTS = 1

# Variance floor in squared degrees; limits a feature's precision to about 10 m.
_MIN_VARIANCE = 1e-8

# Approximate row limit per task. A cell is hot if it exceeds this fraction of an average task.
_ROWS_PER_TASK = 200_000
_HOT_CELL_FRACTION = 0.1


def build_fingerprints(lines: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per report with ``clues``, ``first_folder`` and its true position if known."""
    parsed = measurements.parse_lines(lines).filter(
        measurements.is_complete()
        & col("LteScRSRP").isNotNull()
        & is_id_present("ecgi")
        & is_id_present("reportid")
    )
    has_position = measurements.is_usable() & col("id").isNotNull()
    neighbour = expr("struct(xxhash64(LteNcEarfcn, LteNcPci) AS code, margin)")
    return (
        grid.locate(parsed, *measurements.POSITION_FIELDS)
        .withColumn("margin", floor(expr("LteNcRSRP - LteScRSRP") / _BAND_WIDTH_DB))
        .groupBy(REPORT_KEY)
        .agg(
            F.min("folder").alias("first_folder"),
            avg(when(has_position, col("UELongitude"))).alias("true_longitude"),
            avg(when(has_position, col("UELatitude"))).alias("true_latitude"),
            floor(F.max("LteScRSRP") / _BAND_WIDTH_DB).alias("level"),
            collect_set(neighbour).alias("heard"),
        )
        .withColumn("clues", _hashed_features())
        .drop("level", "heard")
    )


def is_training(cutoff_day: str) -> Column:
    """Whether a report has a position and was first seen before ``cutoff_day`` (``yyyyMMdd``)."""
    return col("true_longitude").isNotNull() & (col("first_folder") < cutoff_day)


def train(reports: DataFrame) -> DataFrame:
    """Aggregate materialized reports to a count, mean position and variance by cell and feature."""
    splitter = _CellSkewSplitter(reports.select("ecgi"))
    return _aggregate_feature_positions(splitter.gathered(reports)).unionByName(
        _aggregate_feature_positions(splitter.busy(reports))
    )


def predict(reports: DataFrame, model: DataFrame) -> DataFrame:
    """Predict ``longitude`` and ``latitude`` for materialized reports from cells in the model."""
    priors = model.filter(col("clue") == _CELL_PRIOR_FEATURE).selectExpr(
        "ecgi", "scatter AS cell_scatter"
    )
    pooled_sum_squares = f"reports * scatter + {_PRIOR_REPORTS} * cell_scatter"
    variance = f"({pooled_sum_squares}) / (reports + {_PRIOR_REPORTS} - 1)"
    positions = join_lookup(model, priors, ["ecgi"], stored=True).selectExpr(
        "ecgi",
        "clue",
        *_COORDINATES,
        f"pow({variance} + {_MIN_VARIANCE}D, -2) AS weight",
    )
    report_cols = [name for name in reports.columns if name != "clues"]
    splitter = _CellSkewSplitter(reports.select("ecgi").union(model.select("ecgi")))

    model_rows = positions.select(
        "ecgi",
        array("clue").alias("clues"),
        struct(*_COORDINATES, "weight").alias("place"),
    )
    feature_window = Window.partitionBy("clue", "ecgi")
    regular_matches = (
        _explode_features(
            splitter.gathered(reports.unionByName(model_rows, allowMissingColumns=True))
        )
        .withColumn("found", first("place", ignorenulls=True).over(feature_window))
        .filter("place IS NULL")
        .select(*report_cols, "found.*")
    )
    hot_features = _explode_features(splitter.busy(reports))
    hot_matches = join_lookup(
        hot_features, splitter.busy(positions), ["ecgi", "clue"], stored=True
    )
    return _weighted_mean_positions(regular_matches, report_cols).unionByName(
        _weighted_mean_positions(hot_matches, report_cols)
    )


def evaluate(predictions: DataFrame, model: DataFrame) -> Evaluation:
    """Compare the median error on reports with known positions to a cell-centroid baseline."""
    centroids = model.filter(col("clue") == _CELL_PRIOR_FEATURE).selectExpr(
        "ecgi", "longitude AS mid_longitude", "latitude AS mid_latitude"
    )

    def median_error(prefix: str) -> Column:
        estimate = (f"{prefix}longitude", f"{prefix}latitude")
        return percentile_approx(
            great_circle_m("true_longitude", "true_latitude", *estimate), 0.5
        )

    labelled = predictions.filter("true_longitude IS NOT NULL").join(centroids, "ecgi")
    return Evaluation.of(
        labelled, "median error in metres", median_error(""), median_error("mid_")
    )


class _CellSkewSplitter:
    """Separate hot cells from regular cells based on the row count per ``ecgi``."""

    def __init__(self, cell_ids: DataFrame):
        row_count = cell_ids.count()
        parallelism = cell_ids.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(parallelism, math.ceil(row_count / _ROWS_PER_TASK))
        is_hot = col("count") > _HOT_CELL_FRACTION * row_count / self._tasks
        hot_cells = cell_ids.groupBy("ecgi").count().filter(is_hot).select("ecgi")
        self._busy = broadcast(materialize(hot_cells))

    def busy(self, df: DataFrame) -> DataFrame:
        """Return the rows of hot cells without shuffling them."""
        return df.join(self._busy, "ecgi", "left_semi")

    def gathered(self, df: DataFrame) -> DataFrame:
        """Return the rows of regular cells, repartitioned by ``ecgi``."""
        return df.join(self._busy, "ecgi", "left_anti").repartition(self._tasks, "ecgi")


def _explode_features(reports: DataFrame) -> DataFrame:
    return reports.withColumn("clue", explode("clues")).drop("clues")


def _aggregate_feature_positions(reports: DataFrame) -> DataFrame:
    return (
        _explode_features(reports)
        .groupBy("ecgi", "clue")
        .agg(
            count("*").alias("reports"),
            avg("true_longitude").alias("longitude"),
            avg("true_latitude").alias("latitude"),
            (var_pop("true_longitude") + var_pop("true_latitude")).alias("scatter"),
        )
    )


def _weighted_mean_positions(features: DataFrame, report_cols: list[str]) -> DataFrame:
    means = (
        expr(f"sum({name} * weight) / sum(weight) AS {name}") for name in _COORDINATES
    )
    return features.filter("weight IS NOT NULL").groupBy(report_cols).agg(*means)


def _hashed_features() -> Column:
    """Encode features as 64-bit hashes, since they are only compared for equality."""
    neighbour_features = """array(
        xxhash64('heard', h.code),
        xxhash64('margin', h.code, h.margin),
        xxhash64('heard at', h.code, level),
        xxhash64('margin at', h.code, h.margin, level)
    )"""
    return expr(f"""array_union(
            array({_CELL_PRIOR_FEATURE}, xxhash64('level', level)),
            flatten(transform(heard, h -> {neighbour_features}))
        )""")
