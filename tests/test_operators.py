"""Tests for the distributed operators against brute-force reference implementations.

Size thresholds are set very low so that small inputs exercise the large-data code paths.
"""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ranlens.operators.bisection import LoadBounds, partition_map
from ranlens.operators.colouring import recolour
from ranlens.operators.components import find_roots, label_connected_components
from ranlens.operators.cover import greedy_cover
from ranlens.operators.frequent import find_frequent_rows
from ranlens.operators.lookup import join_lookup
from ranlens.operators.ordering import (
    running_totals,
    sliced_running_totals,
    value_at_quantile,
)
from ranlens.operators.pagerank import pagerank
from ranlens.operators.pairs import salted_join, pair_within_groups
from ranlens.operators.proximity import join_nearest, join_within_distance
from ranlens.operators.refinement import refine_boundaries
from ranlens.workspace import materialize
from tests.support import (
    SHUFFLE_JOIN_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_df,
)


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def scattered(spark, rng):
    """Return points and targets as rows and DataFrames; one key is skewed, one has no targets."""

    def generate_points(num_points, keys, grid_size):
        return [
            (n, rng.choice(keys), *rng.choices(range(grid_size), k=2))
            for n in range(num_points)
        ]

    points = generate_points(300, [0, 0, 1, 2, None], 70)
    targets = generate_points(120, [0] * 20 + [1], 40) + [
        (n, 0, 5, 5) for n in range(120, 130)
    ]
    return (
        points,
        targets,
        create_df(spark, points, "point int, key int, xIndex int, yIndex int"),
        create_df(spark, targets, "target int, key int, target_x int, target_y int"),
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 5])
def test_join_lookup_matches_left_join(spark, rng, broadcast_rows):
    rows = [(rng.choice([0, 0, None, rng.randrange(60)]), n % 3) for n in range(600)]
    names = {key: None if key % 7 == 1 else f"name {key}" for key in range(40)}
    lookup_df = create_df(spark, names.items(), "key int, name string")
    thresholds = {"broadcast_rows": broadcast_rows, "hot_one_in": 10}

    joined_df = join_lookup(
        create_df(spark, rows, "key int, n int"), lookup_df, ["key"], **thresholds
    )

    assert joined_df.columns == ["key", "n", "name"]
    assert_same_rows(joined_df, [(key, n, names.get(key)) for key, n in rows])


def test_large_lookup_join_avoids_hot_key_skew(spark):
    skewed_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS value")

    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = join_lookup(
            skewed_df, lookup_df, ["key"], stored=True, broadcast_rows=10, hot_one_in=10
        )
        partition_sizes = (
            joined_df.groupBy(spark_partition_id()).agg(F.count("value")).collect()
        )

    assert max(size for _, size in partition_sizes) < 1.2 * 8000 / 8


@pytest.mark.parametrize(
    ("count", "few_targets"), [(1, 1000), (3, 1000), (1, 2), (3, 20)]
)
def test_join_nearest_matches_brute_force(scattered, count, few_targets):
    points, targets, *dfs = scattered
    expected = []
    for point, key, x, y in points:
        ranked = sorted(
            ((x - tx) ** 2 + (y - ty) ** 2, t) for t, k, tx, ty in targets if k == key
        )
        top_k = ranked[:count] or [(None, None)]
        expected += [
            (point, rank, *neighbour) for rank, neighbour in enumerate(top_k, 1)
        ]

    nearest_df = join_nearest(
        *dfs,
        tie_break=col("target"),
        side=70,
        keys=["key"],
        count=count,
        few_targets=few_targets,
    )

    assert_same_rows(
        nearest_df.select("point", "place", "distance2", "target"), expected
    )


@pytest.mark.parametrize("reach", [0, 2, 20])
def test_join_within_distance_matches_brute_force(scattered, reach):
    points, targets, *dfs = scattered
    expected = [
        (point, target)
        for (point, key, x, y), (target, target_key, tx, ty) in product(points, targets)
        if key == target_key and max(abs(x - tx), abs(y - ty)) <= reach
    ]

    joined_df = join_within_distance(*dfs, ["key"], reach, "inner")

    assert_same_rows(joined_df.select("point", "target"), expected)


def test_salted_groups_yield_each_pair_once(spark):
    groups = {"crowd": range(25), "couple": range(2), "single": range(1)}
    rows = [(key, name) for key, names in groups.items() for name in names]

    pairs_df = pair_within_groups(
        create_df(spark, rows, "key string, name int"), ["key"], "name", 4
    )

    expected = [
        (key, *pair) for key, names in groups.items() for pair in combinations(names, 2)
    ]
    assert_same_rows(pairs_df.select("key", "a.name", "b.name"), expected)


@pytest.mark.parametrize("totals", [running_totals, sliced_running_totals])
def test_quantiles_from_running_totals_match_exact_quantiles(spark, rng, totals):
    values = {
        "large": rng.choices(range(300), k=1000),
        "small": [4, 4, 9],
        "single": [1],
    }
    histogram = [
        (key, *bucket)
        for key, group in values.items()
        for bucket in Counter(group).items()
    ]
    quantiles = [Fraction(1, 20), Fraction(1, 2), Fraction(1)]

    with settings(spark, SHUFFLE_JOIN_CONF):
        histogram_df = create_df(spark, histogram, "key string, value int, n int")
        totals_df = totals(histogram_df, ["key"], ["value"], col("n"))
        actual = collect_sorted_rows(
            totals_df.groupBy("key").agg(
                *(value_at_quantile("value", q) for q in quantiles)
            )
        )

    def compute_quantile(group, quantile):
        return sorted(group)[-(-len(group) * quantile // 1) - 1]

    assert_same_rows(
        actual,
        [
            (key, *(compute_quantile(v, q) for q in quantiles))
            for key, v in values.items()
        ],
    )


def test_find_roots_resolves_long_parent_chain(spark):
    parent_pointers = [(node, max(node - 1, 0)) for node in range(20)] + [(99, 99)]

    roots_df = find_roots(create_df(spark, parent_pointers, "node int, parent int"))

    assert_same_rows(roots_df, [(node, 0, node) for node in range(20)] + [(99, 99, 0)])


def test_connected_components_are_merged_across_tiles(spark, rng):
    positions = [
        pos for pos in product("ab", range(14), range(14)) if rng.random() < 0.42
    ]
    ids = dict(zip(positions, rng.sample(range(1000), len(positions))))
    labels, previous = ids, None
    while labels != previous:
        previous, offsets = labels, list(product((-1, 0, 1), repeat=2))
        labels = {
            (key, x, y): min(
                previous.get((key, x + dx, y + dy), label) for dx, dy in offsets
            )
            for (key, x, y), label in previous.items()
        }
    rows = [(*pos, ids[pos]) for pos in positions]
    squares_df = create_df(spark, rows, "key string, xIndex int, yIndex int, id bigint")

    components_df = label_connected_components(squares_df, ["key"], tile_side=4)

    assert_same_rows(
        components_df.drop("id"), [(*pos, labels[pos]) for pos in positions]
    )


def test_recolour_leaves_nodes_uncoloured_only_when_colours_are_exhausted(spark):
    preferred_colours = {**dict.fromkeys(range(7), 1), 7: 1, 8: -1, 9: 1}
    members = [("full", node) for node in range(7)] + [
        ("pair", 7),
        ("pair", 8),
        ("pair", 8),
    ]
    nodes_df = create_df(spark, preferred_colours.items(), "node int, wish int")

    colours = dict(
        collect_sorted_rows(
            recolour(nodes_df, create_df(spark, members, "group string, node int"), 4)
        )
    )

    assert Counter(colours[node] for node in range(7)) == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        None: 3,
    }
    assert colours[7] == colours[9] == 1
    assert colours[8] in (0, 2, 3)


def test_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 0, 1), (2, 3, 1), (4, 0, 2)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[3] = 1
    scores = np.full(5, 1 / 5)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = pagerank(
        create_df(spark, edges, "source int, target int, weight bigint"), 7, 0.85
    )

    assert_same_rows(ranks_df, zip(range(5), scores.tolist(), [2, 1, 2, 1, 0]))


def test_greedy_cover_with_candidate_pruning_matches_unpruned_greedy(spark, rng):
    weights = dict(enumerate(rng.choices(range(1, 5), k=62)))
    coverage = {
        candidate: set(range(candidate, candidate + 3)) for candidate in range(60)
    }
    rows = [
        (candidate, item, weights[item])
        for candidate in coverage
        for item in coverage[candidate]
    ]
    expected = []
    for pick in range(1, 6):
        gains = {
            candidate: sum(map(weights.get, items))
            for candidate, items in coverage.items()
        }
        best = max(gains, key=gains.get)
        expected.append((pick, best, gains[best], len(coverage[best])))
        coverage = {
            candidate: items - coverage[best] for candidate, items in coverage.items()
        }

    coverage_df = create_df(spark, rows, "candidate bigint, item bigint, weight bigint")

    assert_same_rows(greedy_cover(coverage_df, picks=5, overlapping=5), expected)


def test_finds_frequent_rows_when_cardinality_far_exceeds_sketch_size(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 = 1 THEN -2 WHEN id % 90 = 2 THEN -3 END"
    df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        f"coalesce({value_expr}, id) AS value"
    )

    estimated_counts = dict(collect_sorted_rows(find_frequent_rows(df, one_in=10)))

    assert set(estimated_counts) == {-1, -2}
    assert 30_000 - 2250 <= estimated_counts[-1] <= 30_000
    assert 10_000 - 2250 <= estimated_counts[-2] <= 10_000


def test_partition_map_chooses_minimum_cut_within_load_bounds(spark):
    nodes_df = create_df(
        spark, [(x, 0, 1) for x in range(20)], "xIndex int, yIndex int, load int"
    )
    edges_df = spark.range(19).selectExpr(
        "named_struct('xIndex', int(id), 'yIndex', 0) AS a",
        "named_struct('xIndex', int(id + 1), 'yIndex', 0) AS b",
        "CASE id WHEN 2 THEN 1 WHEN 8 THEN 5 ELSE 100 END AS weight",
    )

    parts_df = partition_map(
        nodes_df, edges_df, parts=2, loads=LoadBounds(8.5, 11.5)
    ).drop("load")

    assert_same_rows(parts_df, [(x, 0, int(x > 8)) for x in range(20)])


@pytest.mark.parametrize("parts", [7, 12, 20])
def test_partition_map_returns_requested_part_count_with_skewed_load(spark, parts):
    loads = [
        (x, y, 1000.0 if x == y == 0 else float(x)) for x in range(4) for y in range(3)
    ]
    nodes_df = create_df(spark, loads, "xIndex int, yIndex int, load double")
    endpoints = ("struct(xIndex, yIndex) AS a", "struct(xIndex, yIndex) AS b")

    parts_df = partition_map(
        nodes_df,
        nodes_df.selectExpr(*endpoints, "1 AS weight"),
        parts,
        LoadBounds(50, 100),
    )

    assert {row.part for row in parts_df.collect()} == set(range(min(parts, 12)))


@pytest.mark.parametrize(
    ("drawn", "limit", "parts"),
    [
        (2, 4, [0, 0, 1, 1, 1, 1]),
        (2, 3, [0, 0, 0, 1, 1, 1]),
        (1, 4, [0, 0, 0, 1, 1, 1]),
    ],
)
def test_refinement_moves_only_boundary_nodes_within_load_limit(
    spark, drawn, limit, parts
):
    rows = [(x, 0, 1.0, x // 3) for x in range(6)]
    nodes_df = create_df(spark, rows, "xIndex int, yIndex int, load double, part int")
    endpoints = (f"named_struct('xIndex', {x}, 'yIndex', 0)" for x in (drawn, 4))
    edges_df = spark.range(1).selectExpr(*endpoints, "9D").toDF("a", "b", "weight")

    refined_df = refine_boundaries(nodes_df, edges_df, LoadBounds(0, limit))

    assert_same_rows(refined_df.select("xIndex", "part"), enumerate(parts))


def test_large_parts_are_refined_pairwise_until_convergence(spark, monkeypatch):
    rows = [(x, 0, 1.0, 40 * (x // 3)) for x in range(9)]
    nodes_df = create_df(spark, rows, "xIndex int, yIndex int, load double, part int")
    endpoints = (
        f"named_struct('xIndex', int(3 * id + {x}), 'yIndex', 0)" for x in (2, 4)
    )
    edges_df = spark.range(2).selectExpr(*endpoints, "9D").toDF("a", "b", "weight")
    original_apply = GroupedData.applyInArrow
    group_sizes = []

    def spy_apply_in_arrow(grouped_data, *args):
        group_sizes.extend(group["count"] for group in grouped_data.count().collect())
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)

    refined_df = refine_boundaries(nodes_df, edges_df, LoadBounds(0, 4), 4)

    assert_same_rows(
        refined_df.select("xIndex", "part"),
        enumerate([0, 0, 40, 40, 40, 80, 80, 80, 80]),
    )
    assert max(group_sizes) <= 7


def test_many_to_many_salted_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(600).selectExpr("if(id < 400, 0, id) AS key", "id AS name")
    right_df = spark.range(380, 650).selectExpr(
        "if(id < 400, 0, id) AS key", "id AS other"
    )

    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(left_df, right_df, ["key"], "name", rows_per_share=8)
        partition_sizes = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )

    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max(size for _, size in partition_sizes) < 0.3 * sum(
        size for _, size in partition_sizes
    )


def test_multilevel_nearest_search_has_at_most_one_join_per_plan(spark, written_plans):
    points_df = create_df(spark, [(0, 0), (700, 2)], "xIndex int, yIndex int")
    targets = [(x, 1, x) for x in (1, 2, 3, 40, 650, 1000)]
    targets_df = create_df(spark, targets, "target_x int, target_y int, name int")

    nearest_df = join_nearest(
        points_df, targets_df, tie_break=col("name"), side=1001, few_targets=2
    )

    assert_same_rows(
        materialize(nearest_df).select("xIndex", "name"), [(0, 1), (700, 650)]
    )
    assert max(plan.count("Join ") for plan in written_plans) == 1
    assert "Broadcast" not in written_plans[-1]


@pytest.mark.parametrize("rows_per_share", [2, 100])
def test_salted_join_uses_sort_merge_join_despite_small_size_on_disk(
    spark, rows_per_share
):
    df = materialize(spark.range(12).selectExpr("id % 3 AS key", "id AS name"))

    joined_df = salted_join(
        df, df.toDF("key", "other"), ["key"], "name", rows_per_share
    )

    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert joined_df.count() == 48
