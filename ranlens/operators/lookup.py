"""Skew-tolerant joins against a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from ranlens.workspace import materialize, materialize_measuring

# Row limit for broadcasting a narrow table, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 200_000

# A key is hot if it occurs in more than 1 in N rows, so there are always fewer than N hot keys.
HOT_KEY_ONE_IN = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    stored: bool = False,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_one_in: int = HOT_KEY_ONE_IN,
) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must be unique on ``keys``.

    A lookup with at most ``broadcast_rows`` rows is broadcast. Otherwise, hot keys use a broadcast
    join and only the remaining rows are shuffled. This scans ``df`` several times, so it is
    materialized first unless ``stored`` indicates that it already is.
    """
    keys = list(keys)
    lookup, metrics = materialize_measuring(lookup, size=count("*"))
    if metrics["size"] <= broadcast_rows:
        return df.join(broadcast(lookup), keys, "left")

    df = df if stored else materialize(df)
    hot_key_counts = (
        df.groupBy(keys).count().filter(col("count") > df.count() / hot_one_in)
    )
    hot_keys = broadcast(materialize(hot_key_counts.select(keys)))
    hot_lookup = broadcast(lookup.join(hot_keys, keys, "left_semi"))
    hot_joined = df.join(hot_keys, keys, "left_semi").join(hot_lookup, keys, "left")
    return hot_joined.unionByName(
        df.join(hot_keys, keys, "left_anti").join(lookup, keys, "left")
    )
