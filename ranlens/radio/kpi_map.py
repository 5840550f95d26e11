"""Signalling KPIs per grid square. An event identifies only its cell, which serves many squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from ranlens.functions.text import is_id_present
from ranlens.operators.lookup import join_lookup
from ranlens.operators.pairs import salted_join
from ranlens.signalling.events import with_date_as_text
from ranlens.signalling.kpis import count_kpis
from ranlens.workspace import materialize

# Sentinel square ID for events that cannot be mapped to the grid.
UNKNOWN_SQUARE_ID = -1


def build_kpi_map(events: DataFrame, trace: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute ``attempts``, ``successes`` and ``success_rate`` per day, KPI and square.

    An event's cell comes from its latest ``trace`` row. Each cell's counts are allocated to its
    squares in proportion to its reports there, so events are aggregated before the join fans out.
    Events with no cell, or whose cell has no square, go to ``UNKNOWN_SQUARE_ID`` so none are lost.
    """
    event_key = ["event_name", "row_key"]
    latest_cells = trace.groupBy(event_key).agg(
        max_by("ecgi", "trace_id").alias("ecgi")
    )
    counts = materialize(
        count_kpis(events.join(latest_cells, event_key, "left"), ["local_date", "ecgi"])
    )

    squares = materialize(
        cells.filter(is_id_present("ecgi")).select("ecgi", "id", "reportNum")
    )
    totals = squares.groupBy("ecgi").agg(F.sum("reportNum").alias("total"))
    weights = join_lookup(squares, totals, ["ecgi"], stored=True).selectExpr(
        "ecgi", "id", "reportNum / total AS weight"
    )
    mapped = salted_join(weights, counts, ["ecgi"], "id")
    unmapped = counts.join(totals, "ecgi", "left_anti")
    weighted_sums = (
        mapped.unionByName(
            unmapped.selectExpr("*", f"{UNKNOWN_SQUARE_ID}L AS id", "1D AS weight")
        )
        .groupBy("local_date", "application", "id")
        .agg(
            *(
                expr(f"sum({name} * weight) AS {name}")
                for name in ("attempts", "successes")
            )
        )
    )
    return with_date_as_text(weighted_sums).withColumn(
        "success_rate", expr("successes / attempts")
    )
