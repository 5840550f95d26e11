"""Tests for assigning coordinates to grid squares through the Python and SQL APIs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ranlens.jobs.sql_surface import register_grid_lookup, register_views
from ranlens.radio.grid import SQUARE_COLUMNS, Grid
from ranlens.radio.measurements import assign_lines_to_grid
from ranlens.sources.dataset import Dataset
from tests import builders
from tests.support import (
    SHUFFLE_JOIN_CONF,
    assert_same_rows,
    create_input_df,
    append_parquet_file,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    create_df,
)


def get_grid_columns(grid, longitudes):
    """Map each longitude to its grid column index, using a latitude centered in the second row."""
    spark = grid.definition.sparkSession
    positions_df = create_df(
        spark, [(lon, 1.5) for lon in longitudes], "east double, north double"
    )
    return dict(
        collect_sorted_rows(
            grid.locate(positions_df, "east", "north").select("east", "xIndex")
        )
    )


@pytest.fixture
def definition(spark):
    return create_input_df(spark, "grid_info", builders.grid(width=7, height=3))


def test_square_ids_are_row_major_and_margin_is_excluded(spark, definition):
    positions = [
        (1.5, 1.5),
        (7.0, 3.0),
        (0.5, 1.5),
        (1.5, 0.5),
        (7.1, 1.5),
        (None, 1.5),
    ]
    positions_df = create_df(spark, positions, "east double, north double")

    assigned_df = Grid(definition).place(positions_df, "east", "north")

    assert_same_rows(assigned_df, [(1.5, 1.5, 9, 1, 1), (7.0, 3.0, 21, 6, 2)])


def test_keep_margin_includes_margin_squares(definition):
    grid = Grid(definition, keep_margin=True)

    assert get_grid_columns(grid, [0.0, 0.5, -0.1]) == {0.0: 0, 0.5: 0, -0.1: None}
    assert grid.squares().count() == 21


@pytest.mark.parametrize(
    ("edge_rule", "owners"),
    [("deepest", [2, 2, 4, 4, 6]), ("low", [1, 2, 3, 4, 5]), ("high", [2, 3, 4, 5, 6])],
)
def test_edge_rule_breaks_ties_on_shared_boundaries(definition, edge_rule, owners):
    edges = [2.0, 3.0, 4.0, 5.0, 6.0]

    assert get_grid_columns(Grid(definition, edge_rule=edge_rule), edges) == dict(
        zip(edges, owners)
    )


def test_axis_gap_is_unmatched_and_indexes_stay_contiguous(definition):
    grid = Grid(definition.filter("longitude_min != '3.000000'"))

    assert get_grid_columns(grid, [3.0, 3.5, 4.0, 1e300]) == {
        3.0: 2,
        3.5: None,
        4.0: 3,
        1e300: None,
    }


def test_axes_too_large_to_broadcast_give_same_assignments(spark, messy_folder):
    dataset = Dataset(spark, messy_folder)
    small, large = (
        Grid(dataset.table("grid_info"), small_axes=limit) for limit in (1000, 10)
    )
    lines_df = dataset.table("mro_lines")

    assert_same_rows(large.axes, small.axes)
    assert_same_rows(
        assign_lines_to_grid(lines_df, large), assign_lines_to_grid(lines_df, small)
    )


@pytest.mark.parametrize("broadcast_pieces", [0, 1000])
def test_hot_squares_and_unmatched_rows_do_not_skew_partitions(
    spark, definition, broadcast_pieces
):
    longitude_expr = (
        "CASE id % 3 WHEN 0 THEN 1.5D WHEN 1 THEN id % 7 + 0.5D END AS east"
    )
    df = spark.range(0, 9000, 1, 16).selectExpr(
        "id AS n", longitude_expr, "east % 3 AS north"
    )
    grid = Grid(definition, small_axes=2, broadcast_pieces=broadcast_pieces)

    with settings(spark, {**SHUFFLE_JOIN_CONF, "spark.sql.shuffle.partitions": "16"}):
        located_df = grid.locate(df, "east", "north")
        partition_stats = collect_sorted_rows(
            located_df.groupBy(spark_partition_id()).agg(count("*"), F.max("id"))
        )
        assert_same_rows(located_df, Grid(definition).locate(df, "east", "north"))

    assert max(row_count for _, row_count, _ in partition_stats) < 9000 / 6
    assert ("SortMergeJoin" in get_physical_plan(located_df)) == (broadcast_pieces == 0)


def test_sql_function_matches_python_lookup(spark, definition):
    grid = Grid(definition)
    register_grid_lookup(grid)
    df = spark.range(200).selectExpr(
        "id % 20 / 2 - 1 AS east", "id DIV 20 / 2 - 1 AS north"
    )

    sql_df = df.selectExpr("*", "grid_square(east, north) AS square")

    expected_df = grid.locate(df, "east", "north").fillna(-1, list(SQUARE_COLUMNS))
    assert_same_rows(sql_df.select("east", "north", "square.*"), expected_df)
    assert "NestedLoop" not in get_physical_plan(sql_df)


def test_register_views_replaces_existing_views(spark, messy_folder, tmp_path):
    append_parquet_file(tmp_path, "site_lte", [builders.make_site(1, "1-1", 1.5, 1.5)])

    register_views(Dataset(spark, messy_folder))
    register_views(Dataset(spark, str(tmp_path)))

    assert spark.table("site_lte").count() == 1
    assert not spark.catalog.tableExists("mro_lines")
