"""Convert the best-server map to polygons for GIS tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct, to_json

from ranlens.operators.components import label_connected_components
from ranlens.operators.lookup import join_lookup
from ranlens.operators.outlines import trace_patch_rings
from ranlens.radio.grid import AXES, Grid
from ranlens.workspace import materialize


def trace_dominant_cell_rings(dominant_cells: DataFrame, grid: Grid) -> DataFrame:
    """Trace the rings of each 4-connected patch of squares (``id``) dominated by one ``ecgi``."""
    squares = grid.with_indexes(dominant_cells.select("id", "ecgi"))
    patches = materialize(label_connected_components(squares, ["ecgi"], corners=False))
    sizes = patches.groupBy("patch_id", "ecgi").agg(count("*").alias("squares"))
    rings = trace_patch_rings(patches).join(sizes, "patch_id")
    return rings.select("ecgi", "patch_id", "ring_no", "squares", "corners")


def to_geojson_features(rings: DataFrame, grid: Grid) -> DataFrame:
    """Serialize each patch as a single-line GeoJSON polygon feature in degrees, including holes."""
    points = rings.selectExpr(
        "*", "posexplode(array_append(corners, corners[0])) AS (place, corner)"
    ).select("ecgi", "patch_id", "ring_no", "place", "corner.*")
    for axis_name, index_col in zip(AXES, "xy"):
        edges = grid.axes.filter(col("axis") == axis_name).selectExpr(
            f"stack(2, idx + 1, high, if(idx = 0, 0, NULL), low) AS ({index_col}, {axis_name})"
        )
        points = join_lookup(points, edges.dropna(), [index_col], stored=True)

    def collect_sorted_sql(order_by: str, value_expr: str) -> str:
        return f"sort_array(collect_list(struct({order_by}, {value_expr} AS value))).value AS coordinates"

    polygons = (
        points.groupBy("ecgi", "patch_id", "ring_no")
        .agg(expr(collect_sorted_sql("place", "array(longitude, latitude)")))
        .groupBy("ecgi", "patch_id")
        .agg(expr(collect_sorted_sql("ring_no", "coordinates")))
    )
    feature = struct(
        lit("Feature").alias("type"),
        struct(lit("Polygon").alias("type"), "coordinates").alias("geometry"),
        struct("ecgi", "patch_id").alias("properties"),
    )
    return polygons.select(to_json(feature).alias("feature"))
