"""Spatial joins between grid points and nearby targets that avoid a cross join.

Points have the columns ``xIndex`` and ``yIndex``; targets have ``target_x`` and ``target_y``. All
coordinates must be non-negative. If ``keys`` are given, points and targets must also match on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    nth_value,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
)

from ranlens.functions.geometry import squared_length
from ranlens.operators.lookup import MAX_BROADCAST_ROWS
from ranlens.workspace import IterationState, materialize

# A tile with at most this many targets is searched directly instead of being subdivided.
BRUTE_FORCE_MAX_TARGETS = 32

_BLOCK_BITS = 3
_LEVEL_BITS = 2
_TILE_COLUMNS = ("tile_x", "tile_y")
_BLOCK_COLUMNS = ("block_x", "block_y")
_TARGET_COLUMNS = ("target_x", "target_y")


def join_within_distance(
    points: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    how: str,
) -> DataFrame:
    """Join each point to the targets at most ``max_distance`` squares away along both axes.

    Each target is replicated to the tiles its search box overlaps (at most four), so a key that
    occurs across the whole map is partitioned by tile. The result has the point columns and,
    except for semi and anti joins, the target columns other than the keys and coordinates.
    """
    tile_size = 2 * max_distance + 1
    conditions = [f"{key} = target_{key}" for key in keys]
    tiled = targets.withColumnsRenamed({key: f"target_{key}" for key in keys})
    for axis in "xy":
        first_tile, last_tile = (
            f"floor((target_{axis} + {offset}) / {tile_size})"
            for offset in (-max_distance, max_distance)
        )
        tiled = tiled.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
        )
        conditions.append(f"tile_{axis} = floor({axis}Index / {tile_size})")
        conditions.append(f"abs({axis}Index - target_{axis}) <= {max_distance}")
    joined = points.join(tiled, expr(" AND ".join(conditions)), how)
    return joined.drop(
        *_TILE_COLUMNS, *(f"target_{name}" for name in (*keys, "x", "y"))
    )


def join_nearest(
    points: DataFrame,
    targets: DataFrame,
    *,
    tie_break: Column,
    side: int,
    keys: Sequence[str] = (),
    count: int = 1,
    few_targets: int = BRUTE_FORCE_MAX_TARGETS,
) -> DataFrame:
    """Join each point to its ``count`` nearest targets (a kNN join), with no distance limit.

    Adds ``distance2`` (squared Euclidean distance) and ``place`` (1-based rank). Unmatched points
    are kept with null target columns. Ties are broken by ascending ``tie_break``. All grid indexes
    must be less than ``side``.

    If the targets are small enough to broadcast and no key has more than ``few_targets``, each
    point is compared with every target for its key. Otherwise the search traverses a tile tree for
    each block of 8 by 8 squares, pruning tiles that cannot contain a nearest target; a key that
    occurs across the whole map is then partitioned by block. Both strategies are exact and rank a
    short candidate array per point, so candidate pairs are never expanded into rows.
    """
    value_columns = [
        name for name in targets.columns if name not in (*keys, *_TARGET_COLUMNS)
    ]
    candidate_struct = struct(
        tie_break.alias("tie_break"), *_TARGET_COLUMNS, *value_columns
    )
    candidate_array = sort_array(collect_list(candidate_struct)).alias("candidates")
    shifts, target_count = _compute_tile_shifts(targets, keys, side, few_targets)
    if len(shifts) == 1 and target_count <= MAX_BROADCAST_ROWS:
        join_keys = [*keys, *_TILE_COLUMNS]
        points = points.withColumns(
            _tile_index_columns(_TILE_COLUMNS, "xIndex", "yIndex", shifts[0])
        )
        tiled = targets.withColumns(
            _tile_index_columns(_TILE_COLUMNS, *_TARGET_COLUMNS, shifts[0])
        )
        candidates = broadcast(tiled.groupBy(join_keys).agg(candidate_array))
    else:
        join_keys = [*keys, *_BLOCK_COLUMNS]
        points = materialize(points).withColumns(
            _tile_index_columns(_BLOCK_COLUMNS, "xIndex", "yIndex", _BLOCK_BITS)
        )
        eligible_targets = materialize(
            _limit_targets_per_square(targets, keys, tie_break, count)
        )
        nearby = _find_candidate_targets(
            points.select(join_keys).distinct(), eligible_targets, keys, shifts, count
        )
        # Avoid a broadcast: the arrays scale with the points and are far larger in memory than as stored.
        candidates = nearby.groupBy(join_keys).agg(candidate_array).hint("merge")

    def build_sort_key(target: Column, index: Column) -> Column:
        dx = col("xIndex") - target["target_x"]
        dy = col("yIndex") - target["target_y"]
        return struct(squared_length(dx, dy).alias("distance2"), index.alias("choice"))

    nearest = F.slice(sort_array(transform("candidates", build_sort_key)), 1, count)
    return (
        points.join(candidates, join_keys, "left")
        .select("*", posexplode_outer(nearest).alias("place", "near"))
        .selectExpr(
            *(
                name
                for name in points.columns
                if name not in (*_TILE_COLUMNS, *_BLOCK_COLUMNS)
            ),
            *(f"candidates[near.choice].{name} AS {name}" for name in value_columns),
            "near.distance2",
            "coalesce(place, 0) + 1 AS place",
        )
    )


def _compute_tile_shifts(
    targets: DataFrame, keys: Sequence[str], side: int, max_tile_targets: int
) -> tuple[list[int], int]:
    """Return the bit shift for each tile level and the total number of targets.

    Levels start at the whole map and stop once no tile has more than ``max_tile_targets`` targets
    per key, or the tiles are single squares.
    """
    root_shift = max(1, -(-side.bit_length() // _LEVEL_BITS)) * _LEVEL_BITS
    min_overfull_shift, target_count = (
        targets.selectExpr(
            "*",
            f"explode(sequence({_LEVEL_BITS}, {root_shift}, {_LEVEL_BITS})) AS bits",
        )
        .withColumns(_tile_index_columns(_TILE_COLUMNS, *_TARGET_COLUMNS, "bits"))
        .groupBy(*keys, "bits", *_TILE_COLUMNS)
        .count()
        .selectExpr(
            f"min(if(count > {max_tile_targets}, bits, NULL))",
            f"sum(if(bits = {root_shift}, count, 0))",
        )
        .first()
    )
    leaf_shift = (
        root_shift if min_overfull_shift is None else min_overfull_shift - _LEVEL_BITS
    )
    return list(range(root_shift, leaf_shift - 1, -_LEVEL_BITS)), target_count or 0


def _find_candidate_targets(
    blocks: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    shifts: list[int],
    count: int,
) -> DataFrame:
    """Return, for each block, the targets that could be among the nearest to any of its squares.

    Each level is materialized; otherwise one task would run the joins and sorts of all levels.
    """
    join_keys = [*keys, *_TILE_COLUMNS]
    level_state = IterationState()
    root_bits = max(shifts[0] - _BLOCK_BITS, 0)
    frontier = blocks.withColumns(
        _tile_index_columns(_TILE_COLUMNS, *_BLOCK_COLUMNS, root_bits)
    )
    for parent_shift, child_shift in zip(shifts, shifts[1:]):
        children = (
            targets.withColumns(
                _tile_index_columns(_TILE_COLUMNS, *_TARGET_COLUMNS, parent_shift)
            )
            .withColumns(
                _tile_index_columns(
                    ("child_x", "child_y"), *_TARGET_COLUMNS, child_shift
                )
            )
            .groupBy(*join_keys, "child_x", "child_y")
            .agg(
                *(
                    expr(f"{bound}(target_{axis}) AS {bound}_{axis}")
                    for bound, axis in _bounding_box_fields()
                )
            )
        )
        candidate_tiles = _prune_distant_boxes(
            frontier.join(children, join_keys), keys, count
        )
        frontier, _ = level_state.store(
            candidate_tiles.selectExpr(
                *keys, *_BLOCK_COLUMNS, "child_x AS tile_x", "child_y AS tile_y"
            )
        )
    leaves = targets.withColumns(
        _tile_index_columns(_TILE_COLUMNS, *_TARGET_COLUMNS, shifts[-1])
    ).selectExpr(
        "*",
        *(f"target_{axis} AS {bound}_{axis}" for bound, axis in _bounding_box_fields()),
    )
    nearby = _prune_distant_boxes(frontier.join(leaves, join_keys), keys, count)
    return level_state.store(nearby.select(*_BLOCK_COLUMNS, *targets.columns))[0]


def _prune_distant_boxes(
    boxes: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Drop bounding boxes whose minimum distance to the block exceeds the maximum of ``count`` others."""
    min_offsets, max_offsets = [], []
    for axis in "xy":
        low = f"shiftleft(block_{axis}, {_BLOCK_BITS})"
        high = f"({low} + {2**_BLOCK_BITS - 1})"
        min_offsets.append(
            expr(f"greatest(min_{axis} - {high}, {low} - max_{axis}, 0)")
        )
        max_offsets.append(expr(f"greatest(max_{axis} - {low}, {high} - min_{axis})"))
    block_window = Window.partitionBy(*keys, *_BLOCK_COLUMNS).orderBy("farthest")
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        boxes.withColumns(
            {
                "closest": squared_length(*min_offsets),
                "farthest": squared_length(*max_offsets),
            }
        )
        .withColumn("enough", nth_value("farthest", count).over(block_window))
        .filter("enough IS NULL OR closest <= enough")
    )


def _limit_targets_per_square(
    targets: DataFrame, keys: Sequence[str], tie_break: Column, count: int
) -> DataFrame:
    """Keep the first ``count`` targets per key and square, ordered by ``tie_break``.

    Targets in the same square are equidistant from any point, so the rest can never be selected.
    """
    rank = row_number().over(
        Window.partitionBy(*keys, *_TARGET_COLUMNS).orderBy(tie_break)
    )
    return targets.withColumn("rank", rank).filter(col("rank") <= count).drop("rank")


def _tile_index_columns(
    names: Sequence[str], x: str, y: str, bits: int | str
) -> dict[str, Column]:
    return {
        name: expr(f"shiftright({index}, {bits})") for name, index in zip(names, (x, y))
    }


def _bounding_box_fields() -> list[tuple[str, str]]:
    return [(bound, axis) for axis in "xy" for bound in ("min", "max")]
