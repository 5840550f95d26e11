"""Means for published tables, rounded to one decimal place with ties away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def round_to_tenths(value: Column) -> Column:
    """Round to one decimal place.

    A sum of doubles has floating-point error that depends on the order of addition.
    Rounding that away first makes a tie such as -95.15 round to -95.2 deterministically.
    """
    return F.round(F.round(value, 10), 1)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate ``value_col`` into a mean weighted by ``weight_col``, to one decimal place."""
    return round_to_tenths(F.sum(col(value_col) * col(weight_col)) / F.sum(weight_col))
