"""Salted joins that spread skewed, row-multiplying join keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, struct

from ranlens.operators.lookup import join_lookup
from ranlens.workspace import materialize, materialize_measuring

ROWS_PER_SALT = 256


def pair_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    rows_per_share: int = ROWS_PER_SALT,
) -> DataFrame:
    """Self-join on ``keys`` to generate the pairs of rows within each group.

    Returns the ``keys`` and the row structs ``a`` and ``b``, where ``a`` has the smaller
    ``id_column``. Single-row groups are filtered out before the join. Large groups are salted so
    that their pairs are generated by multiple tasks.
    """
    df = materialize(df)
    group_sizes = df.groupBy(*keys).count().filter("count > 1")
    group_rows = df.join(group_sizes, list(keys)).select(
        *keys,
        struct(*(column for column in df.columns if column not in keys)).alias("row"),
        ceil(col("count") / rows_per_share).alias("shares"),
    )
    salted = group_rows.selectExpr(
        *keys, f"pmod(xxhash64(row.{id_column}), shares) AS share", "row AS a"
    )
    replicated = group_rows.selectExpr(
        *keys, "explode(sequence(0, shares - 1)) AS share", "row AS b"
    )
    return (
        salted.join(replicated, [*keys, "share"])
        .filter(f"a.{id_column} < b.{id_column}")
        .drop("share")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_share: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many inner join on ``keys``, salting the skewed keys.

    Large groups in ``left`` are salted by a hash of ``salt_by``, and the matching ``right`` rows
    are replicated once per salt. ``left`` is read more than once and should be materialized.

    A sort-merge join is forced because millions of materialized rows can compress to below the
    broadcast threshold.
    """
    salt_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_share).alias("shares")
    )
    skewed_keys, metrics = materialize_measuring(
        salt_counts.filter("shares > 1"), size=count("*")
    )
    if not metrics["size"]:
        return left.join(right.hint("merge"), list(keys))
    salted = join_lookup(left, skewed_keys, keys, stored=True).selectExpr(
        "* EXCEPT (shares)", f"coalesce(pmod(xxhash64({salt_by}), shares), 0) AS share"
    )
    replicated = join_lookup(right, skewed_keys, keys).selectExpr(
        "* EXCEPT (shares)", "explode(sequence(0, coalesce(shares, 1) - 1)) AS share"
    )
    return salted.join(replicated.hint("merge"), [*keys, "share"]).drop("share")
