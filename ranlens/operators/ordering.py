"""Running totals and exact quantiles of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from ranlens.workspace import materialize


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's inclusive cumulative weight (``running``) and total weight (``total``).

    Each group is sorted by one task, so this suits groups of bounded size, such as histograms.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "running": F.sum(weight).over(running_window),
            "total": F.sum(weight).over(full_window),
        }
    )


def sliced_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Compute :func:`running_totals` for groups of any size.

    Range partitioning spreads a large group over many evenly sized partitions. Each partition is
    summed independently and offset by the totals of the preceding ones. The partitioned rows are
    materialized because the sampled range bounds would change on recomputation.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "slice", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_sums = partitioned.groupBy(*keys, "slice").agg(
        F.sum(weight).alias("weight")
    )
    offsets = running_totals(partition_sums, keys, ["slice"], col("weight")).select(
        *keys, "slice", (col("running") - col("weight")).alias("offset"), "total"
    )
    local_totals = running_totals(partitioned, [*keys, "slice"], order, weight).drop(
        "total"
    )
    return local_totals.join(offsets, [*keys, "slice"]).select(
        *rows.columns, (col("offset") + col("running")).alias("running"), "total"
    )


def value_at_quantile(value_col: str, quantile: Fraction) -> Column:
    """Aggregate running totals to the value at ascending rank ``ceil(quantile * total)``."""
    reaches_rank = (
        col("running") * quantile.denominator >= col("total") * quantile.numerator
    )
    return F.min(when(reaches_rank, col(value_col)))
