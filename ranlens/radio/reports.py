"""Measurement reports: grid-assigned rows grouped by grid square, serving cell and report ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ranlens.radio.grid import SQUARE_COLUMNS
from ranlens.radio.serving import serving_code

# RSRP below this threshold (dBm) is classified as weak coverage.
WEAK_RSRP_THRESHOLD = -110

# A neighbour is an interferer if its RSRP is at least the serving RSRP minus this margin (dB).
INTERFERER_MARGIN_DB = 6

REPORT_KEY = (*SQUARE_COLUMNS, "ecgi", "reportid")


def aggregate_report_rsrp(measurements: DataFrame) -> DataFrame:
    """Return one row per report with its maximum serving ``rsrp`` and its ``first_folder``."""
    return measurements.groupBy(*REPORT_KEY).agg(
        F.max("LteScRSRP").alias("rsrp"), F.min("folder").alias("first_folder")
    )


def aggregate_reports(measurements: DataFrame) -> DataFrame:
    """Return one row per report with its serving EARFCN, PCI and ``neighbours``, strongest first.

    Rows are deduplicated before ``collect_list``, so each neighbour appears once per report.
    """
    per_neighbour = measurements.groupBy(*REPORT_KEY, "LteNcEarfcn", "LteNcPci").agg(
        F.min("folder").alias("first_folder"),
        F.min(serving_code()).alias("code"),
        F.max("LteScRSRP").alias("rsrp"),
        F.max("LteNcRSRP").alias("heard"),
    )
    sorted_list_sql = (
        "sort_array(collect_list(struct(-heard AS loss, LteNcEarfcn, LteNcPci)))"
    )
    neighbour_sql = (
        "named_struct('earfcn', n.LteNcEarfcn, 'pci', n.LteNcPci, 'rsrp', -n.loss)"
    )
    return (
        per_neighbour.groupBy(*REPORT_KEY)
        .agg(
            F.min("first_folder").alias("first_folder"),
            F.min("code").alias("code"),
            F.max("rsrp").alias("rsrp"),
            expr(f"transform({sorted_list_sql}, n -> {neighbour_sql}) AS neighbours"),
        )
        .selectExpr(
            "id",
            "ecgi",
            "reportid",
            "xIndex",
            "yIndex",
            "first_folder",
            "code.LteScEarfcn AS earfcn",
            "code.LteScPci AS pci",
            "rsrp",
            "neighbours",
        )
    )


def aggregate_interferers(measurements: DataFrame) -> DataFrame:
    """Aggregate reports like :func:`aggregate_reports`, keeping only interfering neighbours.

    A neighbour outside the margin of its own row's serving RSRP is also outside that of the
    report's maximum. It is nulled first, so most rows of a report are combined before the shuffle.
    """
    is_candidate = expr(f"LteNcRSRP >= LteScRSRP - {INTERFERER_MARGIN_DB}")
    neighbour_columns = ("LteNcEarfcn", "LteNcPci", "LteNcRSRP")
    reports = aggregate_reports(
        measurements.withColumns(
            {c: when(is_candidate, col(c)) for c in neighbour_columns}
        )
    )
    interferers_sql = (
        f"filter(neighbours, n -> n.rsrp >= rsrp - {INTERFERER_MARGIN_DB})"
    )
    return reports.withColumn("neighbours", expr(interferers_sql))
