"""Recursive coordinate bisection (Berger and Bokhari, 1987) that favours low-weight edge cuts."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, hypot, lit

from ranlens.functions.geometry import explode_offsets
from ranlens.operators.lookup import MAX_BROADCAST_ROWS
from ranlens.workspace import IterationState

# Each cut is a straight line perpendicular to one of these directions.
DIRECTIONS = ((1, 0), (2, 1), (1, 1), (1, 2), (0, 1), (1, -2), (1, -1), (2, -1))

# Skip directions in which a region's extent is below this fraction of its maximum extent,
# since those cuts would produce slivers.
_ASPECT_RATIO_THRESHOLD = 0.6

_DIRECTION_KEY = ("part", "parts", "dx", "dy")
_CUT_SORT_ORDER = "lengthwise, overload, underload, crossing, heavier, lopsided"


class LoadBounds(NamedTuple):
    """Target minimum and maximum load per part."""

    least: float
    most: float


def partition_map(
    points: DataFrame, edges: DataFrame, parts: int, loads: LoadBounds
) -> DataFrame:
    """Partition points (``xIndex``, ``yIndex``, ``load``) into ``parts`` convex regions.

    Each edge has a ``weight`` and endpoints ``a`` and ``b``, structs of both indexes. Each region
    is split along the line with the minimum cut weight among those that still allow every part to
    stay within ``loads``. If there is no such line, the most balanced cut is used.
    A side is never assigned more parts than it has points, so the result has fewer parts only if
    there are too few points. Each iteration splits all regions, so about log2(parts) are needed.

    Returns each point with its ``part``.
    """
    # Represent each point as a self-loop; only self-loops carry load.
    self_loop = ("struct(xIndex, yIndex) AS a", "struct(xIndex, yIndex) AS b")
    graph = points.selectExpr(
        *self_loop, "double(load) AS load", "0D AS weight"
    ).unionByName(
        edges.filter("a != b")
        .groupBy("a", "b")
        .agg(lit(0.0).alias("load"), F.sum("weight").alias("weight"))
    )
    graph = graph.selectExpr("*", "0 AS part", f"{min(parts, points.count())} AS parts")
    iteration_state = IterationState()
    for depth in count():
        graph, metrics = iteration_state.store(graph, open=count_if(col("parts") > 1))
        if not metrics["open"]:
            return graph.filter("a = b").select("a.*", "load", "part")
        cuts = _find_best_cuts(graph.filter("parts > 1"), loads)
        # While regions are large there are few cuts, so broadcast them to avoid a skewed shuffle.
        graph = _apply_cuts(
            graph, broadcast(cuts) if 2**depth <= MAX_BROADCAST_ROWS else cuts
        )


def _find_best_cuts(graph: DataFrame, loads: LoadBounds) -> DataFrame:
    """Return each region's cut direction, ``line`` to cut after, and ``lower`` side part count.

    Each edge adds its weight at its lower endpoint and subtracts it at its upper endpoint. A
    running sum along a direction, with at most one row per line, then gives each cut's weight.
    """
    projections = f"{_projection_sql('a')}, {_projection_sql('b')}"
    endpoints = f"stack(2, least({projections}), load, int(a = b), weight, greatest({projections}), 0D, 0, -weight)"
    window = Window.partitionBy(*_DIRECTION_KEY)
    norm = hypot("dx", "dy")
    # Assign about half of the parts, matching the side's load fraction as its point count allows.
    load_fraction = "coalesce(try_divide(below, total), places_below / all_places)"
    target_parts = f"least(greatest(round(parts * {load_fraction}), floor(parts / 3)), ceil(parts * 2 / 3))"
    min_parts = "greatest(1, parts - all_places + places_below)"
    max_parts = "least(parts - 1, places_below)"
    mean_loads = "below / lower, (total - below) / (parts - lower)"
    # Divide the slack in the load bounds among the remaining levels of recursion.
    min_load, max_load = (
        f"total / parts + ({bound!r}D - total / parts) / ceil(log2(parts))"
        for bound in loads
    )
    return (
        graph.select("*", explode_offsets(DIRECTIONS))
        .selectExpr(*_DIRECTION_KEY, f"{endpoints} AS (line, load, places, weight)")
        .groupBy(*_DIRECTION_KEY, "line")
        .agg(*(F.sum(name).alias(name) for name in ("load", "places", "weight")))
        .withColumns(
            {
                "below": F.sum("load").over(window.orderBy("line")),
                "places_below": F.sum("places").over(window.orderBy("line")),
                "crossing": F.round(F.sum("weight").over(window.orderBy("line")), 3),
                "total": F.sum("load").over(window),
                "all_places": F.sum("places").over(window),
                "extent": (F.max("line").over(window) - F.min("line").over(window))
                / norm,
            }
        )
        .filter("places_below < all_places")
        .selectExpr(
            "*",
            f"int(least(greatest({target_parts}, {min_parts}), {max_parts})) AS lower",
        )
        .selectExpr(
            "*",
            f"extent < {_ASPECT_RATIO_THRESHOLD} * max(extent) OVER (PARTITION BY part) AS lengthwise",
            f"round(greatest(greatest({mean_loads}) - ({max_load}), 0), 6) AS overload",
            f"round(greatest({min_load} - least({mean_loads}), 0), 6) AS underload",
            f"round(greatest({mean_loads}), 6) AS heavier",
            "abs(all_places - 2 * places_below) AS lopsided",
        )
        .groupBy("part")
        .agg(expr(f"min(struct({_CUT_SORT_ORDER}, dx, dy, line, lower)) AS cut"))
    )


def _apply_cuts(graph: DataFrame, cuts: DataFrame) -> DataFrame:
    """Assign each row to its side of the cut and drop edges that later cuts do not need."""
    projections = f"{_projection_sql('a')}, {_projection_sql('b')}"
    is_above = f"least({projections}) > line"
    is_below = f"greatest({projections}) <= line"
    return (
        graph.join(cuts.select("part", "cut.*"), "part", "left")
        .selectExpr(
            "a",
            "b",
            "load",
            "weight",
            f"if({is_above}, part + lower, part) AS part",
            f"if({is_above}, parts - lower, if({is_below}, lower, 1)) AS parts",
        )
        .filter("a = b OR parts > 1")
    )


def _projection_sql(point_col: str) -> str:
    """Return SQL for the unnormalized projection of a point onto the direction (``dx``, ``dy``)."""
    return f"bigint(dx) * {point_col}.xIndex + bigint(dy) * {point_col}.yIndex"
