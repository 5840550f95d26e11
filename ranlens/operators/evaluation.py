"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are not re-evaluated by downstream filters and joins.

    Predicate pushdown inlines projected expressions into the filter, so filtering on six parsed
    fields would split the line six more times. Filters on a generator's output cannot be pushed
    below it, and a single-row generator still supports whole-stage code generation.
    """
    column_names = ", ".join(columns)
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({column_names})", f"inline(array(struct({column_names})))"
    )
