"""Tests for best-server polygons against a reference that traces patch boundaries edge by edge."""

import json
import random
from collections import defaultdict

import pytest

from ranlens.operators.components import label_connected_components
from ranlens.operators.outlines import trace_patch_rings
from ranlens.plans.maps import best_server_outlines
from tests.builders import grid, make_measurement
from tests.support import assert_same_rows, create_df, write_tables

NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (-1, 0), (0, -1))


def find_connected_regions(squares):
    unvisited = set(squares)
    while unvisited:
        region = frontier = {min(unvisited)}
        while frontier:
            unvisited -= frontier
            frontier = unvisited & {
                (x + dx, y + dy) for x, y in frontier for dx, dy in NEIGHBOUR_OFFSETS
            }
            region = region | frontier
        yield region


def compute_boundary_rings(patch):
    """Yield the boundary ring between the patch and each 4-connected region of its complement.

    Each ring lists its corner vertices, starting from the smallest.
    """
    xs, ys = (range(min(axis) - 1, max(axis) + 2) for axis in zip(*patch))
    for region in find_connected_regions({(x, y) for x in xs for y in ys} - patch):
        next_vertex = {}
        for x, y in patch:
            corners = [(x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y), (x + 1, y)]
            for (dx, dy), start, end in zip(NEIGHBOUR_OFFSETS, corners, corners[1:]):
                if (x + dx, y + dy) in region:
                    next_vertex[start] = end
        ring = [min(next_vertex)]
        while len(ring) < len(next_vertex):
            ring.append(next_vertex[ring[-1]])
        vertex_triples = zip([ring[-1], *ring], ring, [*ring[1:], ring[0]])
        yield [b for a, b, c in vertex_triples if a[0] != c[0] and a[1] != c[1]]


def compute_expected_rings(squares):
    square_ids_by_cell = defaultdict(dict)
    for ecgi, square_id, x, y in squares:
        square_ids_by_cell[ecgi][x, y] = square_id
    return [
        (ecgi, min(ids[pos] for pos in patch), ring_index, len(patch), ring)
        for ecgi, ids in square_ids_by_cell.items()
        for patch in find_connected_regions(ids)
        for ring_index, ring in enumerate(sorted(compute_boundary_rings(patch)))
    ]


@pytest.mark.parametrize("plan", ["best_server_outlines"])
def test_rings_match_dominant_cell_boundaries(plan, tables, result):
    query = """SELECT DISTINCT d.ecgi, id, xIndex, yIndex
                 FROM grid_dominant_cell d JOIN grid_assign USING (id)"""

    assert_same_rows(
        result, compute_expected_rings(tables.sql.rows(query, "grid_dominant_cell"))
    )


def test_traces_self_touching_patches_with_holes_across_tiles(spark):
    rng = random.Random(3)
    positions = [(x, y) for x in range(24) for y in range(24) if rng.random() < 0.68]
    squares = [("cell", 24 * y + x, x, y) for x, y in positions]
    squares_df = create_df(
        spark, squares, "ecgi string, id bigint, xIndex int, yIndex int"
    )

    rings_df = trace_patch_rings(
        label_connected_components(squares_df, tile_side=16, corners=False)
    )

    assert_same_rows(
        rings_df, [(row[1], row[2], row[4]) for row in compute_expected_rings(squares)]
    )


def test_export_writes_closed_polygons_in_degrees_and_overwrites_previous_output(
    spark, tmp_path
):
    def export_features(name, positions):
        lines = [
            make_measurement(UELongitude=10.25 + x / 2, UELatitude=0.25 + y / 2)
            for x, y in positions
        ]
        tables = {"mro_lines": lines, "grid_info": grid(5, 5, step=0.5, west=10)}
        best_server_outlines(
            spark, write_tables(tmp_path / name, tables), str(tmp_path)
        )
        files = tmp_path.glob("best_server_outlines/part-*")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    assert len(export_features("diagonal", [(1, 1), (2, 2)])) == 2

    patch_with_hole = [(x, y) for x in (1, 2, 3) for y in (1, 2, 3) if (x, y) != (2, 2)]
    exterior_ring = [[10.5, 0.5], [12.0, 0.5], [12.0, 2.0], [10.5, 2.0], [10.5, 0.5]]
    interior_ring = [[11.0, 1.0], [11.0, 1.5], [11.5, 1.5], [11.5, 1.0], [11.0, 1.0]]
    assert export_features("frame", patch_with_hole) == [
        {
            "type": "Feature",
            "geometry": {
                "type": "Polygon",
                "coordinates": [exterior_ring, interior_ring],
            },
            "properties": {"ecgi": "1-1", "patch_id": 7},
        }
    ]
