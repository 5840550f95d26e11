"""Greedy refinement of a spatial graph partitioning, moving one boundary node at a time."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    struct,
    xxhash64,
    zeroifnull,
)

from ranlens.operators.bisection import LoadBounds
from ranlens.operators.proximity import join_nearest
from ranlens.workspace import IterationState, materialize

# Maximum nodes per task when batching consecutive partitions, which bisection leaves adjacent.
MAX_DISTRICT_PLACES = 5_000

# Number of nearest neighbours tested for adjacency to each node.
_NEAREST_NEIGHBOUR_COUNT = 12

# Weight gains below this threshold are treated as rounding error.
_MIN_GAIN = 1e-6


def refine_boundaries(
    nodes: DataFrame,
    links: DataFrame,
    load_bounds: LoadBounds,
    max_district_nodes: int = MAX_DISTRICT_PLACES,
) -> DataFrame:
    """Reassign nodes (``xIndex``, ``yIndex``, ``load``, ``part``) to reduce the weighted edge cut.

    A node moves to an adjacent partition if it has more edge weight to that partition than to its
    own, provided both stay within ``load_bounds`` and its own stays non-empty and connected. Two
    nodes are adjacent if no third lies inside the circle with them as its diameter (Gabriel graph).

    Small partitions are first refined in batches called districts. Pairs of adjacent partitions are
    then refined iteratively until no node can move. A task therefore holds at most
    ``max_district_nodes`` nodes, or the nodes of two partitions.
    """
    columns = (
        f"{_place_id_sql()} AS id",
        "xIndex",
        "yIndex",
        "load",
        "bigint(part) AS part",
    )
    nodes = materialize(nodes.selectExpr(*columns))
    part_sizes = nodes.groupBy("part").count()
    max_part_size, max_part_id = part_sizes.agg(F.max("count"), F.max("part")).first()
    if not max_part_id:
        return nodes.drop("id")

    directed_edges = links.selectExpr(
        f"{_place_id_sql('a.')} AS a", f"{_place_id_sql('b.')} AS b", "weight"
    )
    symmetric_edges = directed_edges.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (id, other)", "weight"
    )
    edges = materialize(
        symmetric_edges.groupBy("id", "other").agg(F.sum("weight").alias("weight"))
    )
    adjacency = materialize(_build_adjacency(nodes))
    edge_lists = edges.groupBy("id").agg(
        expr("sort_array(collect_list(struct(other, weight))) AS ties")
    )
    adjacency_lists = adjacency.groupBy("id").agg(
        collect_list("other").alias("adjoining")
    )
    graph = materialize(adjacency_lists.join(edge_lists, "id", "left"))

    assignments = nodes.select("id", "load", "part")
    parts_per_district = max_district_nodes // max_part_size
    if parts_per_district > 1:
        districts = assignments.withColumn(
            "district", expr(f"part DIV {parts_per_district}")
        )
        assignments = materialize(_refine_districts(districts, graph, load_bounds))
    if parts_per_district <= max_part_id:
        assignment_state = IterationState()
        matching_state = IterationState()
        processed_state = IterationState()
        processed = assignments.selectExpr("id AS district").limit(0)
        while True:
            pairs = _find_candidate_pairs(assignments, edges, adjacency, load_bounds)
            matched, _ = matching_state.store(
                _match_mutual_best_pairs(pairs.join(processed, "district", "left_anti"))
            )
            if matched.isEmpty():
                break
            refined = _refine_districts(
                assignments.join(matched, "part"), graph, load_bounds
            )
            assignments, _ = assignment_state.store(
                refined.unionByName(assignments.join(matched, "part", "left_anti"))
            )
            processed, _ = processed_state.store(
                processed.union(matched.select("district"))
            )
    return nodes.drop("part").join(assignments.select("id", "part"), "id").drop("id")


def _place_id_sql(prefix: str = "") -> str:
    return f"shiftleft(bigint({prefix}xIndex), 32) + {prefix}yIndex"


def _build_adjacency(nodes: DataFrame) -> DataFrame:
    """Return the (``id``, ``other``) pairs of spatially adjacent nodes, in both directions."""
    side = nodes.agg(F.max(greatest("xIndex", "yIndex"))).first()[0] + 1
    targets = nodes.selectExpr(
        "xIndex AS target_x",
        "yIndex AS target_y",
        "id AS other",
        "xIndex AS x",
        "yIndex AS y",
    )
    points = nodes.select("id", "xIndex", "yIndex")
    nearest = join_nearest(
        points,
        targets,
        tie_break=col("other"),
        side=side,
        count=_NEAREST_NEIGHBOUR_COUNT + 1,
    )
    offset = expr("struct(other, bigint(x - xIndex) AS x, bigint(y - yIndex) AS y)")
    gabriel_filter = "filter(near, a -> forall(near, b -> (a.x - b.x) * b.x + (a.y - b.y) * b.y <= 0))"
    neighbour_lists = (
        nearest.filter("other != id")
        .groupBy("id")
        .agg(collect_list(offset).alias("near"))
    )
    directed_pairs = neighbour_lists.selectExpr(
        "id AS a", f"explode({gabriel_filter}.other) AS b"
    )
    return directed_pairs.selectExpr("stack(2, a, b, b, a) AS (id, other)").distinct()


def _find_candidate_pairs(
    assignments: DataFrame,
    edges: DataFrame,
    adjacency: DataFrame,
    load_bounds: LoadBounds,
) -> DataFrame:
    """Return each partition ``pair`` with the total ``gain`` of the moves ``load_bounds`` allows.

    ``district`` is a hash of the nodes in both partitions, so it changes whenever either does.
    """
    targets = assignments.selectExpr("id AS other", "part AS target")
    part_weights = (
        edges.join(targets, "other")
        .groupBy("id", "target")
        .agg(F.sum("weight").alias("pull"))
    )
    part_stats = assignments.groupBy("part").agg(
        F.sum("load"), bit_xor(xxhash64("id", "part"))
    )
    adjacent_parts = (
        adjacency.join(targets, "other")
        .select("id", "target")
        .distinct()
        .join(assignments, "id")
    )
    return (
        adjacent_parts.filter("target != part")
        .join(part_weights, ["id", "target"])
        .join(part_weights.toDF("id", "part", "own_pull"), ["id", "part"], "left")
        .join(part_stats.toDF("part", "own_total", "own_places"), "part")
        .join(part_stats.toDF("target", "total", "places"), "target")
        .withColumn("gain", col("pull") - zeroifnull("own_pull"))
        .filter(col("gain") > _MIN_GAIN)
        .filter(
            (expr("own_total - load") >= load_bounds.least)
            & (expr("total + load") <= load_bounds.most)
        )
        .groupBy(
            expr("sort_array(array(part, target)) AS pair"),
            expr("own_places ^ places AS district"),
        )
        .agg(F.sum("gain").alias("gain"))
    )


def _match_mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    """Return ``part`` and ``district`` for partitions that are each other's highest-gain match."""
    pairs_by_part = pairs.withColumn("part", explode("pair")).groupBy("part")
    best_pairs = pairs_by_part.agg(
        F.max(struct("gain", "district")).district.alias("district")
    )
    parts_by_district = best_pairs.groupBy("district").agg(
        collect_list("part").alias("pair")
    )
    return parts_by_district.filter("size(pair) = 2").selectExpr(
        "explode(pair) AS part", "district"
    )


def _refine_districts(
    assignments: DataFrame, graph: DataFrame, load_bounds: LoadBounds
) -> DataFrame:
    """Apply greedy moves within each ``district`` (a group of whole partitions) until convergence."""
    min_load, max_load = load_bounds

    def refine_district(district: pa.Table) -> pa.Table:
        district = district.sort_by("id")
        index_by_id = {
            node_id: index for index, node_id in enumerate(district["id"].to_pylist())
        }
        edges = [
            [
                (index_by_id[node_id], weight)
                for node_id, weight in map(dict.values, node_edges or ())
                if node_id in index_by_id
            ]
            for node_edges in district["ties"].to_pylist()
        ]
        adjacency = [
            {
                index_by_id[node_id]
                for node_id in neighbour_ids
                if node_id in index_by_id
            }
            for neighbour_ids in district["adjoining"].to_pylist()
        ]
        node_parts = district["part"].to_pylist()
        node_loads = district["load"].to_pylist()
        part_loads = Counter()
        for part, load in zip(node_parts, node_loads):
            part_loads[part] += load

        def is_connected_without(node: int) -> bool:
            if not (
                same_part_neighbours := {
                    other
                    for other in adjacency[node]
                    if node_parts[other] == node_parts[node]
                }
            ):
                return False
            frontier, visited = {min(same_part_neighbours)}, {
                min(same_part_neighbours),
                node,
            }
            while frontier and not same_part_neighbours <= visited:
                frontier = {
                    b
                    for a in frontier
                    for b in adjacency[a]
                    if node_parts[b] == node_parts[node]
                } - visited
                visited |= frontier
            return bool(frontier)

        def try_move(node: int) -> bool:
            if part_loads[node_parts[node]] - node_loads[node] < min_load:
                return False
            part_weights = Counter()
            for other, weight in edges[node]:
                part_weights[node_parts[other]] += weight
            adjacent_parts = sorted({node_parts[other] for other in adjacency[node]})
            feasible_parts = (
                candidate
                for candidate in adjacent_parts
                if part_loads[candidate] + node_loads[node] <= max_load
            )
            best_part = max(
                feasible_parts, key=part_weights.__getitem__, default=node_parts[node]
            )
            if part_weights[best_part] <= part_weights[
                node_parts[node]
            ] + _MIN_GAIN or not is_connected_without(node):
                return False
            part_loads.update(
                {node_parts[node]: -node_loads[node], best_part: node_loads[node]}
            )
            node_parts[node] = best_part
            return True

        while sum(map(try_move, range(len(node_parts)))):
            pass
        return district.select(["id", "load"]).append_column("part", [node_parts])

    districts = assignments.join(graph, "id").groupBy("district")
    return districts.applyInArrow(refine_district, "id long, load double, part long")
