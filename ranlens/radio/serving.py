"""Serving cell aggregates per grid square, and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number, struct

from ranlens.functions.means import round_to_tenths, weighted_mean
from ranlens.functions.text import is_digits, is_id_present
from ranlens.radio.grid import SQUARE_COLUMNS, with_bounds
from ranlens.workspace import materialize

SQUARE_CELL_KEY = (*SQUARE_COLUMNS, "ecgi")
TABLE_COLUMNS = (
    "id",
    "ecgi",
    "LteScEarfcn",
    "LteScPci",
    "reportNum",
    "LteScRSRP",
    "LteScRSRQ",
)

REPORT_TOTALS_SCHEMA = (
    "id bigint, xIndex int, yIndex int, ecgi string, reportid string, "
    "code struct<LteScEarfcn string, LteScPci string>, lines bigint, rsrp_sum double, "
    "rsrq_sum double"
)

_RANKED_CELL_COLUMNS = ("id", "ecgi", "reportNum", "LteScRSRP")


def serving_code() -> Column:
    """Return the serving EARFCN and PCI as a struct that sorts by EARFCN first."""
    return struct("LteScEarfcn", "LteScPci")


def aggregate_report_totals(measurements: DataFrame, *keys: str) -> DataFrame:
    """Return the minimum ``code``, ``lines`` count and signal sums per report and extra ``keys``.

    Grouping by report first avoids skew by spreading a hot square or cell across the cluster.
    """
    return merge_report_totals(lines_to_report_totals(measurements, *keys), *keys)


def lines_to_report_totals(measurements: DataFrame, *keys: str) -> DataFrame:
    """Convert each grid-assigned measurement row to a partial report total."""
    return measurements.withColumn("code", serving_code()).selectExpr(
        *SQUARE_CELL_KEY,
        "reportid",
        *keys,
        "code",
        "1L AS lines",
        "LteScRSRP AS rsrp_sum",
        "LteScRSRQ AS rsrq_sum",
    )


def merge_report_totals(report_totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial totals for the same report, for example across several days."""
    return report_totals.groupBy(*SQUARE_CELL_KEY, "reportid", *keys).agg(
        *signal_aggregates()
    )


def serving_cells(report_totals: DataFrame) -> DataFrame:
    """Return the report count and signal means over measurement rows per square and serving cell.

    Each input row with a non-null ``reportid`` counts as one report.
    """
    report_count = count("reportid").alias("reportNum")
    return with_mean_signals(
        report_totals.groupBy(*SQUARE_CELL_KEY).agg(report_count, *signal_aggregates())
    )


def signal_aggregates() -> list[Column]:
    """Return aggregate expressions for the minimum ``code``, total ``lines`` and signal sums."""
    sums = (F.sum(name).alias(name) for name in ("lines", "rsrp_sum", "rsrq_sum"))
    return [F.min("code").alias("code"), *sums]


def with_mean_signals(totals: DataFrame) -> DataFrame:
    """Convert per-cell ``reportNum`` and :func:`signal_aggregates` columns to the output schema."""
    return totals.select(
        *SQUARE_CELL_KEY,
        "code.*",
        "reportNum",
        round_to_tenths(expr("rsrp_sum / lines")).alias("LteScRSRP"),
        round_to_tenths(expr("rsrq_sum / lines")).alias("LteScRSRQ"),
    )


def compute_square_totals(cells: DataFrame, grid_definition: DataFrame) -> DataFrame:
    """Return bounds, report count and serving cell count per measured square in the definition."""
    totals = cells.groupBy("id").agg(
        F.sum("reportNum").alias("reportNum"), count("*").alias("scellNum")
    )
    return with_bounds(totals, grid_definition)


def compute_carrier_means(cells: DataFrame, prefix: str) -> DataFrame:
    """Average the cells' published means per square and carrier, weighted by ``reportNum``.

    ``prefix`` is 'LteSc' for serving cells and 'LteNc' for neighbours.
    """
    return cells.groupBy("id", f"{prefix}Earfcn").agg(
        weighted_mean(f"{prefix}RSRP", "reportNum").alias("avgRSRP"),
        weighted_mean(f"{prefix}RSRQ", "reportNum").alias("avgRSRQ"),
        F.sum("reportNum").alias("reportNumSum"),
    )


def find_dominant_cells(cells: DataFrame) -> DataFrame:
    """Return each square's top cell by report count, its report share and the runner-up.

    Cells without an ECGI are excluded. Each task emits only its top two cells per square, so a
    heavily skewed square, such as one containing a default position, is never shuffled in full to
    a single partition.
    """
    identified_cells = materialize(
        cells.filter(is_id_present("ecgi")).select(*_RANKED_CELL_COLUMNS)
    )
    rank_window = Window.partitionBy("id").orderBy(
        desc("reportNum"), desc("LteScRSRP"), "ecgi"
    )
    cell_sql = "struct(ecgi, reportNum, LteScRSRP)"
    top_cells = (
        identified_cells.withColumn("place", row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy("id")
        .agg(
            expr(f"max(if(place = 1, {cell_sql}, NULL)) AS best"),
            expr(f"max(if(place = 2, {cell_sql}, NULL)) AS runner_up"),
        )
    )
    totals = identified_cells.groupBy("id").agg(
        count("*").alias("cells"), F.sum("reportNum").alias("total")
    )
    return top_cells.join(totals, "id").selectExpr(
        "id",
        "cells",
        "best.ecgi",
        "best.reportNum AS reports",
        "best.LteScRSRP AS rsrp",
        "best.reportNum / total AS report_share",
        "runner_up.ecgi AS second_ecgi",
        "runner_up.LteScRSRP AS second_rsrp",
    )


def find_carrier_gaps(
    serving_means: DataFrame, neighbour_means: DataFrame
) -> DataFrame:
    """Find squares where another carrier has higher mean RSRP than the dominant serving carrier."""
    dominant_carriers = (
        serving_means.filter(is_digits("LteScEarfcn"))
        .groupBy("id")
        .agg(
            expr(
                "min(struct(-reportNumSum, LteScEarfcn, reportNumSum, avgRSRP)) AS serving"
            )
        )
    )
    return (
        neighbour_means.filter(is_digits("LteNcEarfcn"))
        .join(dominant_carriers, "id")
        .filter("LteNcEarfcn != serving.LteScEarfcn AND avgRSRP > serving.avgRSRP")
        .groupBy("id", "serving")
        .agg(
            expr("min(struct(-avgRSRP, LteNcEarfcn, reportNumSum, avgRSRP)) AS better")
        )
        .selectExpr(
            "id",
            "serving.LteScEarfcn AS serving_earfcn",
            "serving.reportNumSum AS reports",
            "serving.avgRSRP AS serving_rsrp",
            "better.LteNcEarfcn AS better_earfcn",
            "better.reportNumSum AS better_lines",
            "better.avgRSRP AS better_rsrp",
            "round(better.avgRSRP - serving.avgRSRP, 1) AS gain_db",
        )
    )
