"""Physical cell identities (PCI): interference, collisions, confusions, reuse and replanning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    sort_array,
)

from ranlens.functions.text import is_digits, is_id_present, parse_short_int
from ranlens.operators.colouring import recolour
from ranlens.operators.lookup import join_lookup
from ranlens.operators.pairs import pair_within_groups
from ranlens.operators.proximity import join_nearest
from ranlens.radio.grid import Grid
from ranlens.radio.neighbours import NEIGHBOUR_KEY
from ranlens.radio.relations import resolve_observed_cells
from ranlens.radio.sites import to_proximity_targets
from ranlens.workspace import materialize

# LTE PCIs range from 0 to 503.
PCI_COUNT = 504

_PCI_KEY = ["earfcn", "pci"]


def find_mod3_interference(reports_with_neighbours: DataFrame) -> DataFrame:
    """Find each cell's competing neighbours with the same carrier and the same PCI modulo 3."""
    same_carrier = parse_short_int("n.earfcn") == parse_short_int("earfcn")
    is_mod3_conflict = same_carrier & (
        parse_short_int("n.pci") % 3 == parse_short_int("pci") % 3
    )
    reports = materialize(
        reports_with_neighbours.filter(is_id_present("ecgi")).drop(
            "xIndex", "yIndex", "first_folder"
        )
    )
    conflict_counts = (
        reports.withColumn("n", explode("neighbours"))
        .filter(is_mod3_conflict)
        .groupBy(
            "ecgi",
            parse_short_int("earfcn").alias("earfcn"),
            parse_short_int("n.pci").alias("neighbour_pci"),
            "id",
        )
        .agg(count_distinct("reportid").alias("n"))
        .groupBy("ecgi", "earfcn", "neighbour_pci")
        .agg(F.sum("n").alias("clash_reports"), count("*").alias("squares"))
    )
    return conflict_counts.join(reports.groupBy("ecgi").count(), "ecgi").selectExpr(
        "* EXCEPT (count)", "clash_reports / count AS clash_share"
    )


def find_collisions(cells: DataFrame) -> DataFrame:
    """Find pairs of cells that serve the same grid squares with the same carrier and PCI."""
    return (
        pair_within_groups(_select_cells_with_pci(cells), ["id", *_PCI_KEY], "ecgi")
        .groupBy(
            *_PCI_KEY, col("a.ecgi").alias("ecgi_a"), col("b.ecgi").alias("ecgi_b")
        )
        .agg(
            count("*").alias("squares"),
            F.sum("a.reportNum").alias("reports_a"),
            F.sum("b.reportNum").alias("reports_b"),
        )
    )


def find_colliding_cells(cells: DataFrame) -> DataFrame:
    """Return each ``ecgi`` that :func:`find_collisions` would report, without enumerating pairs."""
    cells_with_pci = materialize(_select_cells_with_pci(cells))
    group_keys = ["id", *_PCI_KEY]
    collision_groups = cells_with_pci.groupBy(group_keys).count().filter("count > 1")
    colliding_cells = join_lookup(
        cells_with_pci, collision_groups, group_keys, stored=True
    ).filter("count > 1")
    return colliding_cells.select("ecgi").distinct()


def find_confusions(
    observations: DataFrame, identified_neighbours: DataFrame
) -> DataFrame:
    """Find serving cells for which one neighbour carrier and PCI resolves to multiple cells."""
    line_counts = (
        observations.filter(is_digits("LteNcEarfcn") & is_digits("LteNcPci"))
        .groupBy("ecgi", *NEIGHBOUR_KEY)
        .agg(F.sum("lines").alias("lines"))
    )
    column_mapping = {"LteNcEarfcn": "earfcn", "LteNcPci": "pci"}
    pairs = materialize(
        resolve_observed_cells(line_counts, identified_neighbours).withColumnsRenamed(
            column_mapping
        )
    )
    group_keys = ["source_ecgi", *_PCI_KEY]
    ambiguous_pcis = (
        pairs.select(*group_keys, "target_ecgi")
        .distinct()
        .groupBy(group_keys)
        .agg(sort_array(collect_list("target_ecgi")).alias("targets"))
        .filter("size(targets) > 1")
    )
    observation_totals = (
        pairs.select(*group_keys, "id", "lines")
        .distinct()
        .groupBy(group_keys)
        .agg(F.sum("lines").alias("line_count"), count("*").alias("squares"))
    )
    return ambiguous_pcis.join(observation_totals, group_keys)


def compute_reuse_distances(cells: DataFrame, grid: Grid) -> DataFrame:
    """For each cell, count the other cells that reuse its carrier and PCI and find the nearest."""
    cells = materialize(cells.select("ecgi", *_PCI_KEY, "xIndex", "yIndex"))
    two_nearest = join_nearest(
        cells,
        to_proximity_targets(cells, *_PCI_KEY, "ecgi AS other"),
        tie_break=col("other"),
        side=grid.side,
        keys=_PCI_KEY,
        count=2,
    )
    return (
        two_nearest.groupBy("ecgi", *_PCI_KEY)
        .agg(expr("min(if(other = ecgi, NULL, struct(distance2, other))) AS nearest"))
        .join(cells.groupBy(_PCI_KEY).count(), _PCI_KEY)
        .selectExpr(
            "ecgi",
            *_PCI_KEY,
            "count - 1 AS reusers",
            "nearest.other AS nearest_ecgi",
            "nearest.distance2",
        )
    )


def replan_pcis(cells: DataFrame, relations: DataFrame) -> DataFrame:
    """Assign distinct PCIs to related cells on a carrier, changing PCIs only where necessary.

    A cell and all its observed neighbours need distinct PCIs wherever they share a carrier. Each
    source cell and carrier therefore forms one conflict group, which avoids enumerating pairs.
    """
    cells = materialize(cells.selectExpr("ecgi AS node", "earfcn", "pci AS wish"))
    conflict_groups = (
        relations.selectExpr(
            "source_ecgi", "explode(array(source_ecgi, target_ecgi)) AS node"
        )
        .distinct()
        .join(cells, "node")
        .selectExpr("struct(source_ecgi, earfcn) AS group", "node")
    )
    return cells.join(recolour(cells, conflict_groups, PCI_COUNT), "node").toDF(
        "ecgi", "earfcn", "old_pci", "new_pci"
    )


def _select_cells_with_pci(cells: DataFrame) -> DataFrame:
    valid_cells = cells.filter(
        is_id_present("ecgi") & is_digits("LteScEarfcn") & is_digits("LteScPci")
    )
    return valid_cells.selectExpr(
        "id", "LteScEarfcn AS earfcn", "LteScPci AS pci", "ecgi", "reportNum"
    )
