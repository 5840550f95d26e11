"""Coverage maps: signal strength per square, over time and across zoom levels."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    lag,
    struct,
    when,
)

from ranlens.functions.geometry import offsets_within_square, explode_offsets
from ranlens.functions.text import is_digits
from ranlens.operators.ordering import running_totals, value_at_quantile
from ranlens.operators.proximity import join_nearest
from ranlens.radio import measurements
from ranlens.radio.grid import SQUARE_COLUMNS, Grid, with_bounds
from ranlens.radio.reports import REPORT_KEY, WEAK_RSRP_THRESHOLD
from ranlens.radio.sites import to_proximity_targets
from ranlens.workspace import materialize

_MIN_REPORTS = 3


def summarise_signal(placed_lines: DataFrame, definition: DataFrame) -> DataFrame:
    """Return the bounds, mean serving RSRP, line count and cell count per defined square."""
    totals = placed_lines.groupBy("id").agg(
        avg("LteScRSRP").alias("LteScRSRP"),
        F.count("*").alias("reportNum"),
        count_distinct("ecgi").alias("scellNum"),
    )
    return with_bounds(totals, definition)


def square_levels(reports: DataFrame) -> DataFrame:
    """Compute ``reports``, ``weak_reports``, ``mean_rsrp`` and the ``weak`` flag per square."""
    totals = reports.groupBy(*SQUARE_COLUMNS).agg(*_rsrp_aggregates(weight="1L"))
    return totals.withColumn("weak", _exceeds_report_threshold("weak_reports"))


def compute_square_coverage(reports: DataFrame) -> DataFrame:
    """Compute the :func:`square_levels` metrics plus the exact 5th and 50th RSRP percentiles.

    Percentiles come from a per-square histogram whose size is bounded by the RSRP reporting
    range, which avoids sorting the reports of high-traffic squares.
    """
    histogram = reports.groupBy(*SQUARE_COLUMNS, "rsrp").agg(F.count("*").alias("n"))
    return (
        running_totals(histogram, SQUARE_COLUMNS, ["rsrp"], col("n"))
        .groupBy(*SQUARE_COLUMNS)
        .agg(
            *_rsrp_aggregates(weight="n"),
            value_at_quantile("rsrp", Fraction(1, 20)).alias("p05_rsrp"),
            value_at_quantile("rsrp", Fraction(1, 2)).alias("p50_rsrp"),
        )
        .withColumn("weak", _exceeds_report_threshold("weak_reports"))
    )


def classify_square_quality(
    placed_lines: DataFrame, rsrq_threshold: float = -12
) -> DataFrame:
    """Classify each square by whether it suffers from weak coverage or interference.

    A report is interfered when its RSRP is usable but its best RSRQ is below ``rsrq_threshold``.
    The ``diagnosis`` is 'weak' (needs more signal) if over 30% of reports are weak, else
    'interfered' (needs less signal from other cells) if over 30% are interfered, else 'good'.
    Squares with fewer than three reports are 'unknown'.
    """
    return (
        placed_lines.groupBy(*REPORT_KEY)
        .agg(F.max("LteScRSRP").alias("rsrp"), F.max("LteScRSRQ").alias("rsrq"))
        .groupBy(*SQUARE_COLUMNS)
        .agg(
            *_rsrp_aggregates(weight="1L"),
            expr(
                f"count_if(rsrp >= {WEAK_RSRP_THRESHOLD} AND rsrq < {rsrq_threshold}) AS interfered_reports"
            ),
            avg("rsrq").alias("mean_rsrq"),
        )
        .withColumn(
            "diagnosis",
            when(_exceeds_report_threshold("weak_reports"), "weak")
            .when(_exceeds_report_threshold("interfered_reports"), "interfered")
            .when(col("reports") >= _MIN_REPORTS, "good")
            .otherwise("unknown"),
        )
    )


def build_tile_pyramid(reports: DataFrame, zoom_levels: int = 6) -> DataFrame:
    """Aggregate reports into tiles 2^zoom squares wide, for each zoom below ``zoom_levels``."""
    cell_stats = reports.groupBy(*SQUARE_COLUMNS, "ecgi").agg(
        *_rsrp_aggregates(weight="1L")
    )
    return (
        cell_stats.selectExpr("*", f"explode(sequence(0, {zoom_levels - 1})) AS zoom")
        .groupBy(
            "zoom",
            expr("shiftright(xIndex, zoom) AS tile_x"),
            expr("shiftright(yIndex, zoom) AS tile_y"),
        )
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("weak_reports").alias("weak_reports"),
            count_distinct("id").alias("squares"),
            count_distinct("ecgi").alias("cells"),
            expr("sum(mean_rsrp * reports) / sum(reports) AS mean_rsrp"),
        )
    )


def compute_daily_changes(reports: DataFrame) -> DataFrame:
    """Compare each square's daily metrics and serving cells with its previous measured day.

    Cells are pre-aggregated by the day they last served the square before any per-square window
    is applied, so partition size depends on the number of days, not the number of cells.
    """
    square_window = Window.partitionBy("id").orderBy("folder_day")
    cell_window = Window.partitionBy("id", "ecgi").orderBy("folder_day")
    previous_day_window = (
        Window.partitionBy("id").orderBy("day_number").rangeBetween(-1, -1)
    )
    daily_stats = (
        reports.groupBy(
            "id", measurements.folder_day("first_folder").alias("folder_day"), "ecgi"
        )
        .agg(F.count("*").alias("n"), F.sum("rsrp").alias("total"))
        .withColumn("last_served", lag("folder_day").over(cell_window))
        .groupBy("id", "folder_day", "last_served")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.count("*").alias("cells"),
        )
        .withColumn("day_number", dense_rank().over(square_window))
        .withColumn(
            "stayed",
            col("last_served") == F.max("folder_day").over(previous_day_window),
        )
        .groupBy("id", "folder_day")
        .agg(
            F.sum("n").alias("reports"),
            expr("sum(total) / sum(n) AS mean_rsrp"),
            F.sum("cells").alias("cells"),
            expr("sum(if(stayed, cells, 0)) AS stayed"),
        )
    )
    previous_stats = lag(struct("folder_day", "reports", "mean_rsrp", "cells")).over(
        square_window
    )
    return (
        daily_stats.withColumn("before", previous_stats)
        .filter("before IS NOT NULL")
        .selectExpr(
            "id",
            "folder_day",
            "before.folder_day AS previous_day",
            "reports",
            "before.reports AS previous_reports",
            "mean_rsrp",
            "before.mean_rsrp AS previous_rsrp",
            "before.cells - stayed AS cells_lost",
            "cells - stayed AS cells_gained",
        )
    )


def compute_idw_sums(squares: DataFrame, value_col: str, radius: int) -> DataFrame:
    """Compute inverse distance weighting (IDW) sums per position from squares within ``radius``.

    Returns the number of contributing squares, their total weight and their weighted sum. Weights
    are inverse squared distances, and a square does not contribute to its own position.
    """
    return (
        squares.select(
            "*",
            explode_offsets(
                offset for offset in offsets_within_square(radius) if offset != (0, 0)
            ),
        )
        .groupBy(expr("xIndex + dx AS xIndex"), expr("yIndex + dy AS yIndex"))
        .agg(
            F.count("*").cast("int").alias("donors"),
            expr("sum(1 / (dx * dx + dy * dy)) AS weight"),
            expr(f"sum({value_col} / (dx * dx + dy * dy)) AS weighted_sum"),
        )
    )


def interpolate_gaps(square_stats: DataFrame, grid: Grid, radius: int = 2) -> DataFrame:
    """Estimate each unmeasured square's RSRP as the IDW mean of nearby measured squares."""
    square_stats = materialize(square_stats.select(*SQUARE_COLUMNS, "mean_rsrp"))
    return (
        grid.squares()
        .join(square_stats, "id", "left_anti")
        .join(
            compute_idw_sums(square_stats, "mean_rsrp", radius),
            ["xIndex", "yIndex"],
            "left",
        )
        .fillna(0, ["donors"])
        .selectExpr(*SQUARE_COLUMNS, "donors", "weighted_sum / weight AS filled_rsrp")
    )


def compute_overlap(
    reports_with_neighbours: DataFrame, min_interferers: int = 3
) -> DataFrame:
    """Compute each square's share of usable reports with several co-channel interferers."""
    return (
        reports_with_neighbours.filter(
            (col("rsrp") >= WEAK_RSRP_THRESHOLD) & is_digits("earfcn")
        )
        .selectExpr("id", "size(filter(neighbours, n -> n.earfcn = earfcn)) AS rivals")
        .groupBy("id")
        .agg(
            F.count("*").alias("reports"),
            expr(f"count_if(rivals >= {min_interferers}) AS overlapped"),
            expr(f"count_if(rivals >= {min_interferers}) / count(*) AS overlap_share"),
            avg("rivals").alias("mean_rivals"),
        )
    )


def find_isolated_reports(lines: DataFrame, grid: Grid) -> DataFrame:
    """Return the squares with isolated (no-neighbour) reports, with isolated and usable counts.

    Both counts are computed in a single pass over the lines.
    """
    is_isolated = col("LteScRSRP").isNotNull()
    for name in ("LteNcRSRP", "LteNcEarfcn", "LteNcPci"):
        is_isolated &= measurements.is_marked_missing(name)
    flagged_lines = measurements.parse_lines(lines).withColumns(
        {"alone": is_isolated, "kept": measurements.is_usable()}
    )
    return (
        grid.place(flagged_lines.filter("alone OR kept"), *measurements.POSITION_FIELDS)
        .groupBy("id", "ecgi", "reportid")
        .agg(
            expr("max(if(alone, LteScRSRP, NULL)) AS rsrp"),
            bool_or("kept").alias("kept"),
        )
        .groupBy("id")
        .agg(
            F.count("rsrp").alias("isolated_reports"),
            avg("rsrp").alias("mean_rsrp"),
            count_if("kept").alias("kept_reports"),
        )
        .filter("isolated_reports > 0")
    )


def find_nearest_sites(
    reports: DataFrame, cells: DataFrame, grid: Grid, count: int = 3
) -> DataFrame:
    """Find each measured square's nearest site squares and count the reports their cells serve."""
    cells = materialize(
        cells.selectExpr("ecgi", "id AS site_square", "xIndex", "yIndex")
    )
    reports_per_cell = materialize(
        reports.groupBy(*SQUARE_COLUMNS, "ecgi").agg(F.count("*").alias("n"))
    )
    locations = cells.groupBy("site_square", "xIndex", "yIndex").agg(
        F.count("*").alias("cells")
    )
    nearest = join_nearest(
        reports_per_cell.select(*SQUARE_COLUMNS).distinct(),
        to_proximity_targets(locations, "site_square", "cells"),
        tie_break=col("site_square"),
        side=grid.side,
        count=count,
    )
    reports_per_site = (
        reports_per_cell.join(cells.select("ecgi", "site_square"), "ecgi")
        .groupBy("id", "site_square")
        .agg(F.sum("n").alias("n"))
    )
    return (
        nearest.filter("site_square IS NOT NULL")
        .join(reports_per_site, ["id", "site_square"], "left")
        .selectExpr(
            "id",
            "place",
            "site_square",
            "distance2",
            "cells",
            "coalesce(n, 0) AS served_reports",
        )
    )


def _rsrp_aggregates(weight: str) -> list[Column]:
    """Return RSRP aggregates for rows that each represent ``weight`` reports of equal RSRP."""
    return [
        expr(f"sum({weight}) AS reports"),
        expr(f"sum(if(rsrp < {WEAK_RSRP_THRESHOLD}, {weight}, 0)) AS weak_reports"),
        expr(f"sum(rsrp * {weight}) / sum({weight}) AS mean_rsrp"),
    ]


def _exceeds_report_threshold(count_col: str) -> Column:
    """Return whether a square has enough reports and ``count_col`` exceeds 30% of them."""
    return expr(f"reports >= {_MIN_REPORTS} AND 10 * {count_col} > 3 * reports")
