"""Approximate aggregates using bounded, mergeable sketches to avoid shuffling rows or reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from ranlens.operators.frequent import find_frequent_rows
from ranlens.radio.measurements import POSITION_FIELDS, folder_day


def estimate_square_traffic(measurements: DataFrame, precision: int = 12) -> DataFrame:
    """Return each square's exact row count and approximate distinct reports and serving cells.

    The standard error is 1.04 / sqrt(2^precision), and small counts are nearly exact.
    """
    return measurements.groupBy("id").agg(
        count("*").alias("line_count"),
        hll_sketch_estimate(_hll_sketch(precision, "ecgi", "reportid")).alias(
            "reports"
        ),
        hll_sketch_estimate(_hll_sketch(precision, "ecgi")).alias("cells"),
    )


def estimate_rsrp_quantiles(
    valid_measurements: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each cell's p5, p50 and p95 RSRP with a rank error of at most 1 / ``accuracy``."""
    quantiles = percentile_approx("LteScRSRP", [0.05, 0.5, 0.95], accuracy)
    return (
        valid_measurements.groupBy("ecgi")
        .agg(count("*").alias("line_count"), quantiles.alias("q"))
        .selectExpr("ecgi", "line_count", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def build_daily_carrier_sketches(
    measurements: DataFrame, precision: int = 14
) -> DataFrame:
    """Return the row count and HLL sketches of squares and reports per serving carrier and day."""
    carrier = col("LteScEarfcn").alias("earfcn")
    day = folder_day().alias("folder_day")
    return measurements.groupBy(carrier, day).agg(
        count("*").alias("line_count"),
        _hll_sketch(precision, "id").alias("squares"),
        _hll_sketch(precision, "ecgi", "reportid").alias("reports"),
    )


def estimate_carrier_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct squares and reports per carrier from daily sketches.

    Filter the sketches first to get totals for a different date range.
    """
    cumulative_window = Window.partitionBy("earfcn").orderBy("folder_day")
    sketch_columns = ("squares", "reports")
    return daily_sketches.select(
        "earfcn",
        "folder_day",
        "line_count",
        *(hll_sketch_estimate(name).alias(f"day_{name}") for name in sketch_columns),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"total_{name}"
            )
            for name in sketch_columns
        ),
    )


def frequent_positions(
    valid_measurements: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find positions in more than 1 / ``inverse_support`` of rows, with estimated row counts."""
    frequent = find_frequent_rows(
        valid_measurements.select(*POSITION_FIELDS), inverse_support
    )
    return frequent.withColumnRenamed("estimate", "line_count")


def _hll_sketch(precision: int, *columns: str) -> Column:
    """Build a HyperLogLog aggregate, hashing first to support composite keys and empty strings."""
    return hll_sketch_agg(xxhash64(*columns), precision)
