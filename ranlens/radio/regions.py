"""Multi-square regions: coverage holes, service patches, hotspots and candidate sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from ranlens.functions.geometry import (
    offsets_within_square,
    offsets_within_radius,
    explode_offsets,
)
from ranlens.functions.text import is_id_present
from ranlens.operators.components import find_roots, label_connected_components
from ranlens.operators.cover import greedy_cover
from ranlens.radio.grid import SQUARE_COLUMNS
from ranlens.workspace import materialize

_INDEX_COLUMNS = ["xIndex", "yIndex"]
_SHIFTED_INDEX_EXPRS = ("xIndex + dx AS xIndex", "yIndex + dy AS yIndex")


def find_weak_regions(square_stats: DataFrame) -> DataFrame:
    """Return the size, report counts and bounding box of each connected region of weak squares."""
    weak_squares = square_stats.filter("weak").select(
        *SQUARE_COLUMNS, "reports", "weak_reports"
    )
    return (
        label_connected_components(weak_squares)
        .groupBy(col("patch_id").alias("region_id"))
        .agg(
            count("*").alias("squares"),
            F.sum("reports").alias("reports"),
            F.sum("weak_reports").alias("weak_reports"),
            F.min("xIndex").alias("min_x"),
            F.max("xIndex").alias("max_x"),
            F.min("yIndex").alias("min_y"),
            F.max("yIndex").alias("max_y"),
        )
    )


def find_service_patches(cells: DataFrame) -> DataFrame:
    """Find each cell's connected patches of squares.

    The patch with the most reports is flagged ``is_main``; the others are coverage islands.
    """
    squares = cells.filter(is_id_present("ecgi")).select(
        "ecgi", *SQUARE_COLUMNS, "reportNum"
    )
    patches = materialize(
        label_connected_components(squares, ["ecgi"])
        .groupBy("ecgi", "patch_id")
        .agg(count("*").alias("squares"), F.sum("reportNum").alias("reports"))
    )
    main_patches = patches.groupBy("ecgi").agg(
        expr("min(struct(-reports, patch_id)).patch_id AS main")
    )
    return patches.join(main_patches, "ecgi").selectExpr(
        "* EXCEPT (main)", "patch_id = main AS is_main"
    )


def find_hotspots(square_stats: DataFrame) -> DataFrame:
    """Cluster squares around local maxima of report count using steepest ascent."""
    squares = materialize(square_stats.select(*SQUARE_COLUMNS, "reports"))
    neighbourhood_maxima = (
        squares.select("*", explode_offsets(offsets_within_square(1)))
        .groupBy(*map(expr, _SHIFTED_INDEX_EXPRS))
        .agg(expr("min(struct(-reports, id)).id AS parent"))
    )
    parent_pointers = squares.join(neighbourhood_maxima, _INDEX_COLUMNS).selectExpr(
        "id AS node", "parent", "reports"
    )
    return (
        find_roots(parent_pointers)
        .groupBy(col("root").alias("peak_id"))
        .agg(
            F.max("reports").alias("peak_reports"),
            count("*").alias("squares"),
            F.sum("reports").alias("reports"),
            F.max("steps").alias("max_steps"),
        )
    )


def choose_new_sites(
    square_stats: DataFrame, max_sites: int = 10, radius: int = 3
) -> DataFrame:
    """Select measured squares for new small cells by greedy maximum coverage of weak reports."""
    squares = materialize(square_stats.select(*SQUARE_COLUMNS, "weak", "weak_reports"))
    candidate_coverage = (
        squares.filter("weak")
        .select("*", explode_offsets(offsets_within_radius(radius)))
        .selectExpr(*_SHIFTED_INDEX_EXPRS, "id AS item", "weak_reports AS weight")
        .join(squares.selectExpr(*_INDEX_COLUMNS, "id AS candidate"), _INDEX_COLUMNS)
    )
    selected_sites = greedy_cover(
        candidate_coverage.drop(*_INDEX_COLUMNS),
        max_sites,
        overlapping=len(offsets_within_radius(2 * radius)),
    )
    return (
        squares.join(
            broadcast(selected_sites.withColumnRenamed("candidate", "id")), "id"
        )
        .withColumnRenamed("items", "squares")
        .select("pick", *SQUARE_COLUMNS, "gain", "squares")
        .orderBy("pick")
        .limit(max_sites)
    )
