"""Relations between cells: neighbour lists, influence scores and fallback coverage.

All are derived from the observations and identified neighbours in :mod:`ranlens.radio.neighbours`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    greatest,
    least,
    row_number,
)

from ranlens.functions.text import is_id_present
from ranlens.operators.lookup import join_lookup
from ranlens.operators.pagerank import pagerank
from ranlens.operators.pairs import salted_join
from ranlens.radio.neighbours import NEIGHBOUR_KEY
from ranlens.radio.reports import WEAK_RSRP_THRESHOLD


def resolve_observed_cells(
    observations: DataFrame, identified_neighbours: DataFrame
) -> DataFrame:
    """Resolve observations to serving (``source_ecgi``) and neighbour (``target_ecgi``) cells."""
    sources = observations.filter(is_id_present("ecgi")).withColumnRenamed(
        "ecgi", "source_ecgi"
    )
    cell_pairs = salted_join(
        sources,
        _select_identified_targets(identified_neighbours),
        NEIGHBOUR_KEY,
        "source_ecgi",
    )
    return cell_pairs.filter("source_ecgi != target_ecgi")


def build_neighbour_list(
    observations: DataFrame, identified_neighbours: DataFrame
) -> DataFrame:
    """Aggregate observations per source and target cell, flagging mutual neighbour relations."""
    edge_key = ("source_ecgi", "target_ecgi")
    undirected_edge_window = Window.partitionBy(least(*edge_key), greatest(*edge_key))
    return (
        resolve_observed_cells(observations, identified_neighbours)
        .groupBy(*edge_key)
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("id").alias("squares"),
            F.sum("stronger_lines").alias("stronger_lines"),
            expr("sum(rsrp_sum) / sum(lines) AS mean_rsrp"),
        )
        .withColumn("mutual", count("*").over(undirected_edge_window) == 2)
    )


def compute_influence(
    relations: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each cell's PageRank (weighted by line count) and in-degree in the neighbour list."""
    edges = relations.selectExpr(
        "source_ecgi AS source", "target_ecgi AS target", "line_count AS weight"
    )
    return pagerank(edges, iterations, damping).toDF("ecgi", "score", "heard_by")


def compute_fallback_coverage(
    placed_lines: DataFrame, identified_neighbours: DataFrame
) -> DataFrame:
    """Count each cell's reports with no fallback and find its most frequent fallback cell.

    A report falls back to its strongest usable neighbour other than the serving cell. When a
    neighbour resolves to several cells, only the first by ECGI can be selected, or the second if
    the first is the serving cell, so the join does not fan out. ``placed_lines`` may be read more
    than once and should be materialized.
    """
    neighbour_window = Window.partitionBy(*NEIGHBOUR_KEY).orderBy("target_ecgi")
    fallback_candidates = (
        _select_identified_targets(identified_neighbours)
        .withColumn("place", row_number().over(neighbour_window))
        .filter("place <= 2")
        .groupBy(*NEIGHBOUR_KEY)
        .agg(
            F.min("target_ecgi").alias("first_cell"),
            F.max("target_ecgi").alias("second_cell"),
        )
    )
    lines = placed_lines.filter(is_id_present("ecgi")).select(
        *NEIGHBOUR_KEY, "ecgi", "reportid", "LteNcRSRP"
    )
    usable_condition = f"LteNcRSRP >= {WEAK_RSRP_THRESHOLD} AND other IS NOT NULL"
    fallback_counts = (
        join_lookup(lines, fallback_candidates, NEIGHBOUR_KEY, stored=True)
        .selectExpr(
            "*",
            "coalesce(nullif(first_cell, ecgi), nullif(second_cell, ecgi)) AS other",
        )
        .groupBy("id", "ecgi", "reportid")
        .agg(
            expr(
                f"min(if({usable_condition}, struct(-LteNcRSRP, other), NULL)).other AS fallback"
            )
        )
        .groupBy("ecgi", "fallback")
        .agg(count("*").alias("n"))
    )
    return (
        fallback_counts.groupBy("ecgi")
        .agg(
            F.sum("n").alias("reports"),
            expr("sum(if(fallback IS NULL, n, 0)) AS stranded"),
            expr("min(if(fallback IS NULL, NULL, struct(-n, fallback, n))) AS main"),
        )
        .selectExpr(
            "* EXCEPT (main)",
            "main.fallback AS main_fallback",
            "coalesce(main.n, 0) AS main_reports",
        )
    )


def _select_identified_targets(identified_neighbours: DataFrame) -> DataFrame:
    return identified_neighbours.filter(is_id_present("ecgi")).selectExpr(
        *NEIGHBOUR_KEY, "ecgi AS target_ecgi"
    )
