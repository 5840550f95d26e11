"""Find heavy hitters using mergeable summaries (Misra and Gries, 1982; Agarwal et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ranlens.workspace import materialize_measuring


def find_frequent_rows(df: DataFrame, one_in: int) -> DataFrame:
    """Return distinct rows with relative frequency above 1 / ``one_in`` and a count ``estimate``.

    The input must not contain nulls. With N rows and T = N / ``one_in``, estimates never overcount
    and undercount by at most T / 4. Every row with a count above T is returned, and none below
    3T / 4. Each task keeps a fixed number of counters and only those are shuffled, regardless of
    the input's cardinality.
    """
    columns, capacity = df.columns, 4 * one_in

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, row_count = None, 0
        for batch in batches:
            row_count += len(batch)
            merged = pd.concat([counters, batch.assign(estimate=1)])
            counters = merged.groupby(columns, as_index=False, sort=False).sum()
            if len(counters) > capacity:
                counters = counters.nlargest(capacity + 1, "estimate")
                counters["estimate"] -= counters["estimate"].min()
        if row_count:
            yield counters.assign(seen=[row_count] + [0] * (len(counters) - 1))

    schema = df.selectExpr("*", "0L AS estimate", "0L AS seen").schema
    merged = (
        df.mapInPandas(summarise_partition, schema)
        .groupBy(columns)
        .sum("estimate", "seen")
    )
    merged, metrics = materialize_measuring(
        merged.toDF(*columns, "estimate", "seen"), seen=F.sum("seen")
    )
    total = metrics["seen"] or 0
    return merged.where(col("estimate") > total / one_in - total / capacity).drop(
        "seen"
    )
