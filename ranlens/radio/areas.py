"""Tracking area analysis and replanning, combining signalling and radio data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from ranlens.operators.bisection import LoadBounds, partition_map
from ranlens.operators.refinement import refine_boundaries
from ranlens.radio.reports import WEAK_RSRP_THRESHOLD
from ranlens.signalling.events import is_attributed, is_success
from ranlens.signalling.kpis import AREA_UPDATE, KPIS, PAGING
from ranlens.workspace import materialize


def build_scorecard(
    events: DataFrame, reports: DataFrame, cells: DataFrame
) -> DataFrame:
    """Join each area's five success rates with the coverage metrics of its inventory cells."""
    success_rates = (
        try_divide(
            count_if(kpi.applies() & is_success()), count_if(kpi.applies())
        ).alias(f"{kpi.name}_rate")
        for kpi in KPIS
    )
    signalling_metrics = (
        events.filter(is_attributed()).groupBy("tac").agg(*success_rates)
    )
    radio_metrics = (
        reports.groupBy("ecgi")
        .agg(
            count("*").alias("n"),
            F.sum("rsrp").alias("rsrp_sum"),
            count_if(col("rsrp") < WEAK_RSRP_THRESHOLD).alias("weak"),
        )
        .join(cells.filter("tac IS NOT NULL").select("ecgi", "tac"), "ecgi")
        .groupBy("tac")
        .agg(
            count("*").alias("cells"),
            F.sum("n").alias("reports"),
            expr("sum(rsrp_sum) / sum(n) AS mean_rsrp"),
            expr("sum(weak) / sum(n) AS weak_share"),
        )
    )
    return signalling_metrics.join(radio_metrics, "tac", "full").fillna(
        0, ["cells", "reports"]
    )


def estimate_cell_loads(
    events: DataFrame, observations: DataFrame, cells: DataFrame
) -> DataFrame:
    """Estimate ``paging_load`` and ``update_load`` for each cell.

    Events identify only the area, so its paging and update counts are allocated to cells weighted
    by measurement line count. Add-one smoothing gives cells without measurements a share too.
    """
    area_counts = events.groupBy("tac").agg(
        count_if(PAGING.applies()).alias("pages"),
        count_if(AREA_UPDATE.applies()).alias("updates"),
    )
    line_counts = observations.groupBy("ecgi").agg(F.sum("lines").alias("lines"))
    cell_weights = materialize(
        cells.join(line_counts, "ecgi", "left").selectExpr(
            "ecgi", "tac", "xIndex", "yIndex", "coalesce(lines, 0) + 1 AS weight"
        )
    )
    area_weights = cell_weights.groupBy("tac").agg(F.sum("weight").alias("area_weight"))
    return cell_weights.join(
        area_weights.join(area_counts, "tac"), "tac", "left"
    ).selectExpr(
        "ecgi",
        "tac",
        "xIndex",
        "yIndex",
        "coalesce(weight / area_weight * pages, 0) AS paging_load",
        "coalesce(weight / area_weight * updates, 0) AS update_load",
    )


def replan_areas(
    loads: DataFrame,
    relations: DataFrame,
    num_areas: int | None = None,
    tolerance: float = 0.25,
) -> DataFrame:
    """Partition cells into ``num_areas`` contiguous areas with balanced paging load.

    ``num_areas`` defaults to the current number of areas. Boundaries start as straight lines and
    are refined by moving sites while that reduces cross-boundary traffic. A relation's traffic is
    its neighbour line count plus its share of the source cell's area updates, which reflect actual
    handset mobility. As far as site granularity allows, each area's load is within the relative
    ``tolerance`` of an even share; a site above that limit gets its own area.

    Return each cell with its ``old_tac``, ``new_area``, ``neighbour_lines``, and the number of
    those lines that cross a boundary in the current and new plans.
    """
    loads = materialize(loads)
    num_areas = max(num_areas or loads.agg(count_distinct("tac")).first()[0], 1)
    relations = materialize(
        relations.select("source_ecgi", "target_ecgi", "line_count")
    )
    links = materialize(_build_traffic_links(relations, loads))
    sites = materialize(
        loads.groupBy("xIndex", "yIndex").agg(F.sum("paging_load").alias("load"))
    )
    target_load = _target_area_load(sites, num_areas)
    bounds = LoadBounds((1 - tolerance) * target_load, (1 + tolerance) * target_load)
    capped_sites = sites.withColumn("load", least("load", lit(bounds.most)))
    initial_areas = partition_map(capped_sites, links, num_areas, bounds)
    assignments = materialize(
        loads.join(
            refine_boundaries(initial_areas, links, bounds), ["xIndex", "yIndex"]
        ).selectExpr(
            "ecgi",
            "tac AS old_tac",
            "int(part + 1) AS new_area",
            "* EXCEPT (ecgi, tac, load, part)",
        )
    )
    crossings = (
        _join_endpoint_cells(relations, assignments, "old_tac", "new_area")
        .groupBy(col("source_ecgi").alias("ecgi"))
        .agg(
            F.sum("line_count").alias("neighbour_lines"),
            expr(
                "sum(if(source.old_tac <=> target.old_tac, 0, line_count)) AS old_cut_lines"
            ),
            expr(
                "sum(if(source.new_area = target.new_area, 0, line_count)) AS new_cut_lines"
            ),
        )
    )
    return assignments.join(crossings, "ecgi", "left").fillna(0, crossings.columns[1:])


def _target_area_load(sites: DataFrame, num_areas: int) -> float:
    """Estimate the target load per area, assuming each site above it gets its own area."""
    target_load = math.inf
    while True:
        within_target = col("load") <= target_load
        load, num_oversized = sites.agg(
            F.sum(when(within_target, col("load"))), count_if(~within_target)
        ).first()
        if (
            not (next_target := (load or 0.0) / max(num_areas - num_oversized, 1))
            < 0.99 * target_load
        ):
            return next_target
        target_load = next_target


def _build_traffic_links(relations: DataFrame, loads: DataFrame) -> DataFrame:
    """Convert relations to weighted edges between their cells' grid positions ``a`` and ``b``."""
    line_counts = relations.groupBy(expr("source_ecgi AS ecgi")).agg(
        F.sum("line_count").alias("n")
    )
    rates = line_counts.join(loads, "ecgi").selectExpr(
        "ecgi AS source_ecgi", "update_load / n AS rate"
    )
    edges = _join_endpoint_cells(
        relations.join(rates, "source_ecgi"), loads, "xIndex", "yIndex"
    )
    return edges.selectExpr(
        "source AS a", "target AS b", "line_count * (1 + rate) AS weight"
    )


def _join_endpoint_cells(
    relations: DataFrame, cells: DataFrame, *columns: str
) -> DataFrame:
    """Inner join both endpoints to cells, adding ``columns`` as ``source``/``target`` structs."""
    for endpoint in ("source", "target"):
        endpoint_cells = cells.select(
            col("ecgi").alias(f"{endpoint}_ecgi"), struct(*columns).alias(endpoint)
        )
        relations = relations.join(endpoint_cells, f"{endpoint}_ecgi")
    return relations
