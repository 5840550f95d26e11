"""Pointer jumping and connected components for graphs and grid squares."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr
from pyspark.sql.types import LongType, StructField, StructType

from ranlens.functions.geometry import Offset, explode_offsets
from ranlens.workspace import IterationState, materialize

TILE_SIDE = 256

# Forward offsets only, so each pair of adjacent squares is visited once.
_SIDE_OFFSETS = ((1, 0), (0, 1))
_DIAGONAL_OFFSETS = ((-1, 1), (1, 1))


def find_roots(pointers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Follow ``parent`` pointers to find the ``root`` and depth (``steps``) of each ``node``.

    The input is a forest in which each root is its own parent; other columns are preserved. Pointer
    jumping doubles the distance covered per iteration, so a path of length n needs about log2(n).
    """
    paths = pointers.selectExpr(
        "* EXCEPT (parent)",
        "parent AS root",
        "if(parent = node, 0, 1) AS steps",
        "parent = node AS arrived",
    )
    iteration_state = IterationState()
    while True:
        paths, metrics = iteration_state.store(
            paths, under_way=count_if(~col("arrived"))
        )
        if not metrics["under_way"]:
            return paths.drop("arrived")
        ancestors = paths.selectExpr(
            *keys, "node AS root", "struct(root, steps, arrived) AS ahead"
        )
        extended_paths = (
            paths.filter("NOT arrived")
            .join(ancestors, [*keys, "root"])
            .selectExpr(
                "* EXCEPT (root, steps, arrived, ahead)",
                "ahead.root",
                "steps + ahead.steps AS steps",
                "ahead.arrived",
            )
        )
        paths = paths.filter("arrived").unionByName(extended_paths)


def merge_connected_labels(
    df: DataFrame, label_col: str, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each label with the smallest one connected to it by edges (``a``, ``b``).

    Each iteration links every label to its smallest neighbour, contracts the resulting trees to
    their roots, and keeps the edges between roots. Two iterations at least halve the number of
    labels in a component. ``df`` is joined once, on its original labels, so no step shuffles a
    whole component into one partition.
    """
    root_mappings = []
    iteration_state = IterationState()
    while True:
        edges, metrics = iteration_state.store(
            edges.filter("a != b").distinct(), left=count("*")
        )
        if not metrics["left"]:
            break
        endpoints = edges.selectExpr(
            *keys, "explode(array(a, b)) AS node", "least(a, b) AS parent"
        )
        parents = endpoints.groupBy(*keys, "node").agg(F.min("parent").alias("parent"))
        roots = find_roots(parents, keys)
        root_mappings.append(roots)
        edges = _relabel(_relabel(edges, "a", roots, keys), "b", roots, keys)
    if not root_mappings:
        return df
    final_roots = reduce(
        lambda acc, mapping: _relabel(acc, "root", mapping, keys), root_mappings
    )
    return _relabel(df, label_col, final_roots, keys)


def label_connected_components(
    squares: DataFrame,
    keys: Sequence[str] = (),
    tile_side: int = TILE_SIDE,
    corners: bool = True,
) -> DataFrame:
    """Add ``patch_id``, the smallest ``id`` in each square's connected component.

    Uses 8-connectivity if ``corners`` is true (the default), otherwise 4-connectivity. Only squares
    with equal ``keys`` are connected. Each tile is flood-filled independently, so tile size bounds
    the work per task; only components that meet at a tile border are merged across tasks.
    """
    forward_offsets = _SIDE_OFFSETS + _DIAGONAL_OFFSETS if corners else _SIDE_OFFSETS
    offsets = [*forward_offsets, *((-dx, -dy) for dx, dy in forward_offsets)]

    def flood_fill_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_pylist()
        coords = list(zip(tile["xIndex"].to_pylist(), tile["yIndex"].to_pylist()))
        unvisited, labels = set(coords), {}
        for patch_id, seed in sorted(zip(ids, coords)):
            frontier = unvisited & {seed}
            while frontier:
                unvisited -= frontier
                labels.update(dict.fromkeys(frontier, patch_id))
                frontier = unvisited & {
                    (x + dx, y + dy) for x, y in frontier for dx, dy in offsets
                }
        return tile.append_column(
            "patch_id", pa.array([labels[xy] for xy in coords], pa.int64())
        )

    fields = [StructField(field.name, field.dataType) for field in squares.schema]
    schema = StructType([*fields, StructField("patch_id", LongType())])
    tile_keys = [expr(f"{axis}Index DIV {tile_side} AS tile_{axis}") for axis in "xy"]
    labelled = materialize(
        squares.groupBy(*keys, *tile_keys).applyInArrow(flood_fill_tile, schema)
    )
    return merge_connected_labels(
        labelled,
        "patch_id",
        _find_border_links(labelled, keys, tile_side, forward_offsets),
        keys,
    )


def _find_border_links(
    labelled: DataFrame,
    keys: Sequence[str],
    tile_side: int,
    forward_offsets: Sequence[Offset],
) -> DataFrame:
    on_border = " OR ".join(
        f"{axis}Index % {tile_side} IN (0, {tile_side - 1})" for axis in "xy"
    )
    crosses_border = " OR ".join(
        f"({axis}Index + d{axis}) DIV {tile_side} != {axis}Index DIV {tile_side}"
        for axis in "xy"
    )
    border = labelled.filter(on_border).select(*keys, "xIndex", "yIndex", "patch_id")
    neighbours = (
        border.select("*", explode_offsets(forward_offsets))
        .filter(crosses_border)
        .selectExpr(
            *keys, "xIndex + dx AS xIndex", "yIndex + dy AS yIndex", "patch_id AS a"
        )
    )
    return neighbours.join(border, [*keys, "xIndex", "yIndex"]).selectExpr(
        *keys, "a", "patch_id AS b"
    )


def _relabel(
    df: DataFrame, label_col: str, roots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    lookup = roots.selectExpr(*keys, f"node AS {label_col}", "root AS replacement")
    joined = df.join(lookup, [*keys, label_col], "left")
    return joined.withColumn(label_col, coalesce("replacement", label_col)).select(
        df.columns
    )
