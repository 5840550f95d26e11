"""Data quality checks for the radio inputs: measurement lines, grid definition and inventory."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sha2,
    unhex,
    when,
)

from ranlens.functions.geometry import great_circle_m
from ranlens.functions.text import (
    is_id_present,
    parse_number,
    to_short_ecgi,
    parse_short_int,
)
from ranlens.operators.ordering import sliced_running_totals, value_at_quantile
from ranlens.radio import measurements
from ranlens.radio.grid import AXES, Grid


def audit_line_yield(lines: DataFrame, grid: Grid) -> DataFrame:
    """Count lines by validation outcome, along with duplicates, per eNodeB and day.

    The input is scanned once. Duplicates are detected by SHA-256 digest, so 32 bytes are shuffled
    regardless of line length, and are pre-aggregated by day before the window function runs.
    """
    lines = lines.withColumn("folder_day", measurements.folder_day())
    located = grid.locate(
        measurements.parse_lines(lines), *measurements.POSITION_FIELDS
    )
    status = col("verdict")
    on_grid = col("on_grid")
    count_conditions = {
        "line_count": lit(True),
        "malformed": status.isin(*measurements.MALFORMED_STATUSES),
        "missing": status == "missing",
        "off_grid": (status == "usable") & ~on_grid,
        "placed": (status == "usable") & on_grid,
    }
    first_day = F.min("folder_day").over(Window.partitionBy("digest", "enb_id"))
    return (
        located.groupBy(
            unhex(sha2("line", 256)).alias("digest"),
            "enb_id",
            "folder_day",
            measurements.classify_line().alias("verdict"),
            col("id").isNotNull().alias("on_grid"),
        )
        .count()
        .withColumn("is_first", col("folder_day") == first_day)
        .groupBy("enb_id", "folder_day")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
            (F.sum("count") - count_if("is_first")).alias("repeats"),
        )
    )


def audit_grid(grid: Grid) -> DataFrame:
    """Report grid rows with 'bad_bounds' or a 'wrong_id', and missing ids as 'undefined'."""
    squares = grid.definition
    for axis_name in AXES:
        bounds = {
            "low": parse_number(f"{axis_name}_min"),
            "high": parse_number(f"{axis_name}_max"),
        }
        axis = grid.axes.filter(col("axis") == axis_name).selectExpr(
            *bounds, f"idx AS {axis_name}"
        )
        squares = squares.withColumns(bounds).join(axis, list(bounds), "left")
    invalid_squares = (
        squares.selectExpr(
            "id", f"{grid.width}L * latitude + longitude + 1 AS expected_id"
        )
        .filter("NOT id <=> CAST(expected_id AS STRING)")
        .selectExpr(
            "id",
            "nvl2(expected_id, 'wrong_id', 'bad_bounds') AS problem",
            "expected_id",
        )
    )
    missing_ids = (
        squares.sparkSession.range(1, grid.width * grid.height + 1)
        .selectExpr("CAST(id AS STRING) AS id", "'undefined' AS problem")
        .join(grid.definition, "id", "left_anti")
    )
    return invalid_squares.unionByName(missing_ids, allowMissingColumns=True)


def audit_inventory(usable_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reconcile measured cells with the inventory as 'ok', 'mismatch', 'unlisted' or 'silent'."""
    # Filter inside the aggregate so the digit checks run once per group instead of once per line.
    non_null_filter = "FILTER (WHERE earfcn IS NOT NULL AND pci IS NOT NULL)"
    measured_cells = (
        usable_lines.groupBy("ecgi", "LteScEarfcn", "LteScPci")
        .count()
        .groupBy(
            "ecgi",
            parse_short_int("LteScEarfcn").alias("earfcn"),
            parse_short_int("LteScPci").alias("pci"),
        )
        .agg(F.sum("count").alias("n"))
        .groupBy("ecgi")
        .agg(
            expr(f"sum(n) {non_null_filter} AS line_count"),
            expr(f"min(struct(-n, earfcn, pci)) {non_null_filter} AS seen"),
        )
        .filter(is_id_present("ecgi") & col("seen").isNotNull())
    )
    inventory_cells = (
        inventory.groupBy(to_short_ecgi("ecgi").alias("ecgi"))
        .agg(
            count("*").alias("site_rows"),
            expr("max(struct(id, earfcn, pci)) AS listed"),
        )
        .filter(is_id_present("ecgi"))
    )
    return measured_cells.join(inventory_cells, "ecgi", "full").selectExpr(
        "ecgi",
        "coalesce(line_count, 0) AS line_count",
        "coalesce(site_rows, 0) AS site_rows",
        "seen.earfcn AS seen_earfcn",
        "seen.pci AS seen_pci",
        "listed.earfcn AS listed_earfcn",
        "listed.pci AS listed_pci",
        """CASE WHEN listed IS NULL THEN 'unlisted'
                WHEN seen IS NULL THEN 'silent'
                WHEN seen.earfcn = listed.earfcn AND seen.pci = listed.pci THEN 'ok'
                ELSE 'mismatch' END AS verdict""",
    )


def audit_site_positions(
    on_grid_lines: DataFrame, cells: DataFrame, tolerance_m: float = 1000
) -> DataFrame:
    """Compute each site's distance to the coordinate-wise median of the positions its cell serves.

    A site is flagged ``suspect`` if it has at least ten positions and the distance exceeds
    ``tolerance_m``.
    """
    coordinate_counts = (
        on_grid_lines.select("ecgi", *measurements.POSITION_FIELDS)
        .distinct()
        .select(
            "ecgi",
            posexplode(array(*measurements.POSITION_FIELDS)).alias("axis", "degrees"),
        )
        .groupBy("ecgi", "axis", "degrees")
        .agg(count("*").alias("n"))
    )
    medians = (
        sliced_running_totals(
            coordinate_counts, ["ecgi", "axis"], ["degrees"], col("n")
        )
        .withColumn("east", expr("if(axis = 0, degrees, NULL)"))
        .withColumn("north", expr("if(axis = 1, degrees, NULL)"))
        .groupBy("ecgi")
        .agg(
            F.max("total").alias("positions"),
            value_at_quantile("east", Fraction(1, 2)).alias("mid_longitude"),
            value_at_quantile("north", Fraction(1, 2)).alias("mid_latitude"),
        )
    )
    offset = great_circle_m("mid_longitude", "mid_latitude", "longitude", "latitude")
    return (
        medians.join(cells, "ecgi")
        .select("ecgi", "site_id", *medians.columns[1:], offset.alias("offset_m"))
        .withColumn(
            "suspect", (col("positions") >= 10) & (col("offset_m") > tolerance_m)
        )
    )
