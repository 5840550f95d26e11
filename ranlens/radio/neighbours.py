"""Aggregate neighbour observations per square and resolve them to cells.

A handset reports a neighbour only by EARFCN and PCI, a pair that many cells share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from ranlens.functions.means import round_to_tenths
from ranlens.functions.text import parse_int, parse_short_int
from ranlens.operators.evaluation import with_columns_once
from ranlens.operators.proximity import join_nearest, join_within_distance
from ranlens.radio.grid import SQUARE_COLUMNS, Grid
from ranlens.radio.serving import serving_code
from ranlens.radio.sites import to_proximity_targets

# Published match types: matched to a serving cell in the same square, or to the nearest site.
SAME_SQUARE_MATCH = "Scell匹配"
NEAREST_SITE_MATCH = "最近小区匹配"

NEIGHBOUR_KEY = ("id", "LteNcEarfcn", "LteNcPci")
_SIGNAL_COLUMNS = ("reportNum", "LteNcRSRP", "LteNcRSRQ")
_PCI_KEY = ("earfcn", "pci")
_OBSERVATION_KEY = (
    *SQUARE_COLUMNS,
    "ecgi",
    "LteScEarfcn",
    "LteScPci",
    "LteNcEarfcn",
    "LteNcPci",
)


def lines_to_observations(placed_lines: DataFrame) -> DataFrame:
    """Convert each line to the observation schema without aggregating."""
    return placed_lines.selectExpr(
        *_OBSERVATION_KEY,
        "1L AS lines",
        "bigint(LteNcRSRP > LteScRSRP) AS stronger_lines",
        "LteNcRSRP AS rsrp_sum",
        "LteNcRSRQ AS rsrq_sum",
    )


def hearings(placed_lines: DataFrame) -> DataFrame:
    """Aggregate line counts and signal sums per square, serving cell and observed neighbour.

    These observations are all that neighbour analysis needs from the lines, and they scale with
    area rather than traffic. Materialize the result when reusing it to avoid parsing lines again.
    """
    sums = (
        F.sum(name).alias(name)
        for name in ("lines", "stronger_lines", "rsrp_sum", "rsrq_sum")
    )
    return lines_to_observations(placed_lines).groupBy(*_OBSERVATION_KEY).agg(*sums)


def neighbour_signals(observations: DataFrame) -> DataFrame:
    """Compute the line count (``reportNum``) and mean RSRP and RSRQ per square and neighbour."""
    return observations.groupBy(*SQUARE_COLUMNS, "LteNcEarfcn", "LteNcPci").agg(
        F.sum("lines").alias("reportNum"),
        round_to_tenths(expr("sum(rsrp_sum) / sum(lines)")).alias("LteNcRSRP"),
        round_to_tenths(expr("sum(rsrq_sum) / sum(lines)")).alias("LteNcRSRQ"),
    )


def identify_neighbours(
    signals: DataFrame, serving: DataFrame, sites: DataFrame, grid: Grid
) -> DataFrame:
    """Build the neighbour table by resolving each neighbour signal to an ``ecgi``.

    Emits one row per cell serving the same square with the same EARFCN and PCI. If there is none,
    falls back to the nearest listed site with that pair, then to a null ``ecgi``. ``serving`` can
    be any DataFrame with a square, a serving cell and its pair: lines, observations or cells.
    """
    matched = _join_serving_cells(signals, serving)
    nearest = _with_nearest_site(matched, sites, grid, wanted=col("server").isNull())
    return nearest.selectExpr(
        *NEIGHBOUR_KEY,
        *_SIGNAL_COLUMNS,
        "coalesce(server, ecgi) AS ecgi",
        f"nvl2(server, '{SAME_SQUARE_MATCH}', '{NEAREST_SITE_MATCH}') AS matchType",
    )


def audit_neighbour_matches(
    observations: DataFrame, sites: DataFrame, grid: Grid, far_threshold: int = 20
) -> DataFrame:
    """Summarise the neighbour table's match types and match quality per neighbour EARFCN.

    Same-square matches are used to validate the nearest-site rule: ``agreement`` is the share of
    them for which it picks the same cell. ``far_site`` counts the nearest-site matches that are
    more than ``far_threshold`` squares away.
    """
    matched = _join_serving_cells(neighbour_signals(observations), observations)
    return (
        _with_nearest_site(matched, sites, grid, wanted=lit(True))
        .groupBy(col("LteNcEarfcn").alias("earfcn"))
        .agg(
            count("server").alias("same_square"),
            expr("count_if(server IS NULL AND distance2 IS NOT NULL) AS nearest_site"),
            expr(
                f"count_if(server IS NULL AND distance2 > {far_threshold * far_threshold}) AS far_site"
            ),
            expr("count_if(server IS NULL AND distance2 IS NULL) AS unmatched"),
            expr("try_divide(count_if(server = ecgi), count(server)) AS agreement"),
        )
    )


def join_nearby_sites(
    signals: DataFrame, sites: DataFrame, radius: int = 2
) -> DataFrame:
    """Left join neighbours to listed cells with the same EARFCN/PCI within ``radius`` squares."""
    targets = to_proximity_targets(sites, *_PCI_KEY, "ecgi").distinct()
    matched = join_within_distance(
        _with_integer_pci_key(signals), targets, _PCI_KEY, radius, "left"
    )
    return matched.select(*NEIGHBOUR_KEY, *_SIGNAL_COLUMNS, "ecgi").distinct()


def find_unmatched_neighbours(
    placed_lines: DataFrame, sites: DataFrame, radius: int = 20
) -> DataFrame:
    """Find each serving cell's neighbours with no EARFCN/PCI match within ``radius`` squares."""
    line_counts = placed_lines.groupBy(
        "ecgi", "xIndex", "yIndex", "LteNcEarfcn", "LteNcPci", "folder"
    ).agg(count("*").alias("line_count"), F.max("LteNcRSRP").alias("max_rsrp"))
    parsed_counts = with_columns_once(
        line_counts,
        earfcn=parse_short_int("LteNcEarfcn"),
        pci=parse_short_int("LteNcPci"),
    ).filter("earfcn IS NOT NULL AND pci IS NOT NULL")
    targets = to_proximity_targets(sites, *_PCI_KEY).distinct()
    unmatched = join_within_distance(
        parsed_counts, targets, _PCI_KEY, radius, "left_anti"
    )
    return merge_unexplained(
        unmatched.selectExpr("*", "folder AS first_folder", "folder AS last_folder")
    )


def merge_unexplained(findings: DataFrame) -> DataFrame:
    """Merge unmatched-neighbour findings, such as old and new, by serving cell and EARFCN/PCI."""
    return findings.groupBy("ecgi", *_PCI_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.max("max_rsrp").alias("max_rsrp"),
        F.min("first_folder").alias("first_folder"),
        F.max("last_folder").alias("last_folder"),
    )


def _join_serving_cells(signals: DataFrame, serving: DataFrame) -> DataFrame:
    """Left join neighbours to serving cells (``server``) on square, EARFCN and PCI."""
    serving_cells = (
        serving.groupBy("id", col("ecgi").alias("server"))
        .agg(F.min(serving_code()).alias("code"))
        .selectExpr(
            "id",
            "code.LteScEarfcn AS LteNcEarfcn",
            "code.LteScPci AS LteNcPci",
            "server",
        )
    )
    return signals.join(serving_cells, list(NEIGHBOUR_KEY), "left")


def _with_nearest_site(
    matched: DataFrame, sites: DataFrame, grid: Grid, wanted: Column
) -> DataFrame:
    """Add the nearest matching site's ``ecgi`` and ``distance2`` where ``wanted`` is true."""
    return join_nearest(
        _with_integer_pci_key(matched).withColumn("pci", when(wanted, col("pci"))),
        to_proximity_targets(sites, *_PCI_KEY, "ecgi"),
        tie_break=expr("struct(ecgi IS NULL AS unnamed, ecgi)"),
        side=grid.side,
        keys=_PCI_KEY,
    )


def _with_integer_pci_key(signals: DataFrame) -> DataFrame:
    return signals.withColumns(
        {"earfcn": parse_int("LteNcEarfcn"), "pci": parse_int("LteNcPci")}
    )
