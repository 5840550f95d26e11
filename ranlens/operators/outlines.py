"""Trace the boundaries of connected grid patches as polygon rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, col, count_if, expr, lead, row_number

from ranlens.workspace import IterationState

# Headings are east 0, north 1, west 2 and south 3. Around a grid point, quadrant q is the square to
# the left of heading q. Entry q is that point's offset from the square's south-west corner.
_QUADRANT_CORNER_OFFSETS = ((0, 0), (1, 0), (1, 1), (0, 1))


def trace_patch_rings(squares: DataFrame) -> DataFrame:
    """Return the boundary rings of 4-connected patches (``patch_id``, ``xIndex``, ``yIndex``).

    ``corners`` lists a ring's vertices (``x``, ``y``), starting at the smallest and keeping the
    patch on the left. Ring 0 is the exterior and runs counter-clockwise; holes run clockwise, with
    ``ring_no`` ordered by first vertex. No task has to hold all the squares of a patch.
    """
    sorted_vertices = "sort_array(collect_list(struct(ahead > 0, -ahead, struct(x, y) AS corner))).corner"
    rings = _rank_ring_vertices(_find_vertices(squares)).groupBy("patch_id", "first")
    ring_no = row_number().over(Window.partitionBy("patch_id").orderBy("first")) - 1
    return rings.agg(expr(f"{sorted_vertices} AS corners")).select(
        "patch_id", ring_no.alias("ring_no"), "corners"
    )


def _find_vertices(squares: DataFrame) -> DataFrame:
    """Return boundary vertices with a coordinate-ordered ID (``turn``) and successor (``next``).

    Where a patch touches itself diagonally, both boundaries turn right so that they do not cross.
    """
    corners = ", ".join(
        f"xIndex + {dx}, yIndex + {dy}, {1 << quadrant}"
        for quadrant, (dx, dy) in enumerate(_QUADRANT_CORNER_OFFSETS)
    )
    left, behind_left, behind_right, right = (
        f"getbit(quarters, (heading + {offset}) % 4) = 1" for offset in range(4)
    )
    vertices = (
        squares.selectExpr("patch_id", f"stack(4, {corners}) AS (x, y, quarter)")
        .groupBy("patch_id", "x", "y")
        .agg(bit_or("quarter").alias("quarters"))
        .selectExpr("*", "explode(sequence(0, 3)) AS heading")
        .filter(f"{left} AND NOT {right} AND ({behind_right} OR NOT {behind_left})")
        .selectExpr(
            "*",
            "(shiftleft(bigint(x), 30) + y) * 4 + heading AS turn",
            f"(heading + if({behind_right}, 1, 3)) % 4 AS arrival",
        )
    )
    # Segments with the same heading on the same grid line never overlap.
    endpoints = vertices.selectExpr(
        "*", "stack(2, heading, true, arrival, false) AS (way, leaves)"
    )
    line_window = Window.partitionBy("patch_id", "way", expr("if(way % 2 = 0, y, x)"))
    next_vertex = lead("turn").over(
        line_window.orderBy(expr("if(way < 2, x + y, -x - y)"))
    )
    linked = endpoints.withColumn("next", next_vertex).filter("leaves")
    return linked.select("patch_id", "x", "y", "turn", "next")


def _rank_ring_vertices(vertices: DataFrame) -> DataFrame:
    """Add the ring's smallest vertex ID (``first``) and the forward distance to it (``ahead``).

    Pointer jumping doubles the span covered from each vertex per iteration. Once a span and the
    next one have the same minimum vertex, the whole ring has been covered.
    """
    ranked = vertices.selectExpr("*", "turn AS first", "0L AS ahead", "false AS around")
    iteration_state, span = IterationState(), 1
    while True:
        ranked, metrics = iteration_state.store(
            ranked, under_way=count_if(~col("around"))
        )
        if not metrics["under_way"]:
            return ranked
        successors = ranked.selectExpr(
            "turn AS next", "struct(next, first, ahead) AS beyond"
        )
        ranked = ranked.join(successors, "next").selectExpr(
            *("patch_id", "x", "y", "turn"),
            "beyond.next",
            "least(first, beyond.first) AS first",
            f"if(beyond.first < first, beyond.ahead + {span}, ahead) AS ahead",
            "first = beyond.first AS around",
        )
        span *= 2
