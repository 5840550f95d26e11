"""Per-cell metrics: RSRP distribution, overshoot, azimuth and path loss."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log10,
    posexplode,
    regr_intercept,
    regr_slope,
    sqrt,
)

from ranlens.functions.geometry import great_circle_m, squared_length
from ranlens.functions.text import is_id_present, to_short_ecgi
from ranlens.operators.lookup import join_lookup
from ranlens.operators.ordering import sliced_running_totals, value_at_quantile
from ranlens.radio.measurements import POSITION_FIELDS
from ranlens.radio.sites import to_proximity_targets

# Lower bounds of the RSRP histogram bins in dBm; the first and last bins are open-ended.
RSRP_BANDS = tuple(range(-140, -40, 5))

# Cells with a mean resultant length (``focus``) below this are treated as omnidirectional.
_MIN_RESULTANT_LENGTH = 0.1

# A cell more than this many degrees off its planned azimuth points into another cell's sector.
_MAX_AZIMUTH_DEVIATION = 60


def build_rsrp_histogram(reports: DataFrame) -> DataFrame:
    """Return the report count and cumulative share per ECGI and RSRP bin, including empty bins."""
    cumulative_counts = ", ".join(
        [*(f"count_if(rsrp < {upper})" for upper in RSRP_BANDS[1:]), "count(*)"]
    )
    return (
        reports.filter(is_id_present("ecgi"))
        .groupBy("ecgi")
        .agg(
            F.expr(f"array(0, {cumulative_counts}) AS up_to"), count("*").alias("total")
        )
        .select("*", posexplode(lit(list(RSRP_BANDS))).alias("band", "band_low"))
        .selectExpr(
            "ecgi",
            "band_low",
            "up_to[band + 1] - up_to[band] AS reports",
            "up_to[band + 1] / total AS cumulative_share",
        )
    )


def detect_overshoot(
    reports: DataFrame, cells: DataFrame, distance_threshold: int = 10
) -> DataFrame:
    """Compute site-to-report distance statistics per cell, in grid squares, and flag overshoot.

    A cell overshoots when it has at least 20 reports and over 5% are beyond ``distance_threshold``.
    """
    distance = sqrt(squared_length(col("dx"), col("dy")))
    distance_counts = (
        _compute_site_offsets(reports, cells)
        .groupBy("ecgi", distance.alias("distance"))
        .agg(F.sum("n").alias("n"))
    )
    return (
        sliced_running_totals(distance_counts, ["ecgi"], ["distance"], col("n"))
        .groupBy("ecgi")
        .agg(
            F.sum("n").alias("reports"),
            F.expr(f"sum(if(distance > {distance_threshold}, n, 0)) AS far_reports"),
            value_at_quantile("distance", Fraction(9, 10)).alias("p90_distance"),
            F.max("distance").alias("max_distance"),
        )
        .withColumn(
            "overshoots", F.expr("reports >= 20 AND 20 * far_reports > reports")
        )
    )


def estimate_azimuths(
    reports: DataFrame, cells: DataFrame, antennas: DataFrame, min_bearings: int = 20
) -> DataFrame:
    """Estimate the azimuth of each inventory cell with reports and compare it to the planned one.

    ``azimuth`` is the circular mean of the bearings from the site's square to its reports'
    squares, in degrees clockwise from grid north; reports in the site's own square have no bearing.
    ``focus`` is the mean resultant length: 1 if all bearings agree, near 0 if evenly spread. The
    azimuth is null if ``focus`` is near 0 or there are fewer than ``min_bearings`` bearings. A cell
    is flagged ``turned`` if the ``deviation`` from its latest antenna plan entry is non-null and
    exceeds ``_MAX_AZIMUTH_DEVIATION``.
    """
    bearing_count = "sum(if(dx = 0 AND dy = 0, NULL, n))"
    east, north = (
        f"sum(try_divide(n * {offset}, hypot(dx, dy))) / {bearing_count}"
        for offset in ("dx", "dy")
    )
    mean_bearing = "pmod(round(degrees(atan2(east, north)), 1), 360)"
    is_reliable = (
        f"bearings >= {min_bearings} AND hypot(east, north) >= {_MIN_RESULTANT_LENGTH}"
    )
    planned_azimuths = antennas.groupBy(to_short_ecgi("ecgi").alias("ecgi")).agg(
        F.expr("pmod(max_by(azimuth, antenna_id), 360) AS planned_azimuth")
    )
    agg_exprs = {
        "reports": "sum(n)",
        "bearings": bearing_count,
        "east": east,
        "north": north,
    }
    return (
        _compute_site_offsets(reports, cells)
        .groupBy("ecgi")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        .join(planned_azimuths, "ecgi", "left")
        .selectExpr(
            "ecgi",
            "reports",
            f"if({is_reliable}, {mean_bearing}, NULL) AS azimuth",
            "hypot(east, north) AS focus",
            "planned_azimuth",
            "round(180 - abs(abs(azimuth - planned_azimuth) - 180), 1) AS deviation",
            f"coalesce(deviation > {_MAX_AZIMUTH_DEVIATION}, false) AS turned",
        )
    )


def fit_path_loss(
    on_grid_lines: DataFrame, cells: DataFrame, min_samples: int = 20
) -> DataFrame:
    """Fit a least-squares regression of RSRP on log10 distance in metres for each cell.

    Cells whose samples span less than 0.1 in log10 distance are excluded because the slope cannot
    be estimated. The fit uses mergeable moments, so no task needs all of a cell's samples.
    """
    distance_m = great_circle_m(*POSITION_FIELDS, "longitude", "latitude")
    residual_variance = "var_pop(y) - regr_slope(y, x) * covar_pop(y, x)"
    samples = on_grid_lines.select(
        "ecgi", "reportid", *POSITION_FIELDS, col("LteScRSRP").alias("y")
    ).distinct()
    return (
        join_lookup(samples, cells.select("ecgi", "longitude", "latitude"), ["ecgi"])
        .filter("longitude IS NOT NULL")
        .withColumn("x", log10(greatest(distance_m, lit(10.0))))
        .groupBy("ecgi")
        .agg(
            count("*").alias("samples"),
            regr_intercept("y", "x").alias("intercept"),
            regr_slope("y", "x").alias("slope"),
            F.expr(f"sqrt(greatest({residual_variance}, 0)) AS rmse"),
            F.expr("max(x) - min(x) AS span"),
        )
        .filter(f"samples >= {min_samples} AND span >= 0.1D")
        .drop("span")
    )


def _compute_site_offsets(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Return report count ``n`` and site offsets ``dx``, ``dy`` per inventory cell and square."""
    report_counts = reports.groupBy("ecgi", "xIndex", "yIndex").agg(
        count("*").alias("n")
    )
    return (
        join_lookup(report_counts, to_proximity_targets(cells, "ecgi"), ["ecgi"])
        .filter("target_x IS NOT NULL")
        .selectExpr("ecgi", "n", "xIndex - target_x AS dx", "yIndex - target_y AS dy")
    )
