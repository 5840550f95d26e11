"""Interval lookup implemented as a bucketed equi-join.

A plain ``BETWEEN`` join compares every value with every interval and needs an extra shuffle to
deduplicate matches where intervals overlap. Instead, each axis is divided into buckets, and each
bucket's intervals are split into disjoint segments with a precomputed best match. A value is
compared only with the few segments in its bucket and matches at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, nvl2, pmod, spark_partition_id, xxhash64

SEGMENT_COLUMNS = ("axis", "bucket", "edge", "next_edge", "on_edge", "past_edge")

# Values are in degrees. Anything outside [-360, 360] falls into the outermost bucket on its side.
_CLAMP_LIMIT_SQL = "360D"

# In total, an axis's intervals span at most three buckets per interval, plus this many.
_SPARE_BUCKETS = 65_536


def bucket_sql(value: str, bucket_width: str) -> str:
    """Return SQL for the bucket number of a value."""
    return f"floor({_clamp_sql(value)} / {bucket_width})"


def build_disjoint_segments(intervals: DataFrame) -> DataFrame:
    """Split intervals (``axis``, ``idx``, ``low``, ``high``, ``rank``) into disjoint segments.

    Intervals are closed; overlaps resolve to the lowest rank, then the lowest ``idx``. A segment
    spans [``edge``, ``next_edge``) and stores the best match at its start (``on_edge``) and in its
    interior (``past_edge``), along with its axis's ``size`` and ``bucket_width``.

    Buckets are as wide as the narrowest interval, unless very narrow or very wide outliers would
    produce too many buckets.
    """
    width = f"nullif({_clamp_sql('high')} - {_clamp_sql('low')}, 0)"
    axis_window = "OVER (PARTITION BY axis)"
    min_bucket_width = (
        f"sum({width}) {axis_window} / (count(*) {axis_window} + {_SPARE_BUCKETS})"
    )
    low_bucket, high_bucket, edge_bucket, next_edge_bucket = (
        bucket_sql(name, "bucket_width")
        for name in ("low", "high", "edge", "next_edge")
    )
    return (
        intervals.selectExpr(
            "*",
            f"count(*) {axis_window} AS size",
            f"greatest(min({width}) {axis_window}, {min_bucket_width}, 1e-9) AS bucket_width",
        )
        .selectExpr("*", f"explode(sequence({low_bucket}, {high_bucket})) AS bucket")
        .groupBy("axis", "size", "bucket_width", "bucket")
        .agg(expr("sort_array(collect_list(struct(rank, idx, low, high))) AS rivals"))
        .selectExpr("*", "sort_array(array_union(rivals.low, rivals.high)) AS edges")
        .selectExpr("*", "posexplode(edges) AS (place, edge)")
        .selectExpr(
            "axis",
            "size",
            "bucket_width",
            "bucket",
            "edge",
            "coalesce(get(edges, place + 1), double('inf')) AS next_edge",
            "get(filter(rivals, r -> r.low <= edge AND edge <= r.high), 0).idx AS on_edge",
            "get(filter(rivals, r -> r.low <= edge AND edge < r.high), 0).idx AS past_edge",
        )
        .filter(f"bucket BETWEEN {edge_bucket} AND {next_edge_bucket}")
    )


def lookup_interval(
    df: DataFrame,
    value: str,
    segments: DataFrame,
    axis: int,
    bucket_width: float,
    output_col: str,
    num_salts: int = 1,
) -> DataFrame:
    """Add ``output_col``: the ``idx`` of the best-ranked interval containing ``value``, or null.

    Set ``num_salts`` above 1 when the segments are too large to broadcast. Salting spreads a skewed
    bucket's rows over that many copies of its segments, and null values over all partitions.
    """
    bucket = bucket_sql(value, f"{bucket_width!r}D")
    condition = f"axis = {axis} AND bucket = {bucket} AND edge <= {value} AND {value} < next_edge"
    if num_salts > 1:
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        df = df.withColumn(
            "row_share", nvl2(expr(value), pmod(row_hash, num_salts), row_hash)
        )
        segments = segments.selectExpr(
            "*", f"explode(sequence(0L, {num_salts - 1}L)) AS piece_share"
        )
        condition += " AND row_share = piece_share"
    matched_idx = expr(f"if({value} = edge, on_edge, past_edge)")
    joined = df.join(segments, expr(condition), "left").withColumn(
        output_col, matched_idx
    )
    return joined.drop(*SEGMENT_COLUMNS, "row_share", "piece_share")


def lookup_interval_sql(
    value: str, segments_view: str, axis: int, bucket_width: float
) -> str:
    """Return the SQL equivalent of :func:`lookup_interval`, for use inside any expression.

    Each subquery selects a bare column, because only then does Spark plan it as a hash join.
    """
    bucket = bucket_sql(value, f"{bucket_width!r}D")
    from_clause = f"FROM {segments_view} WHERE axis = {axis} AND bucket = {bucket}"
    return f"""coalesce(
        (SELECT on_edge {from_clause} AND edge = {value}),
        (SELECT past_edge {from_clause} AND edge < {value} AND {value} < next_edge)
    )"""


def _clamp_sql(value: str) -> str:
    return f"least(greatest({value}, -{_CLAMP_LIMIT_SQL}), {_CLAMP_LIMIT_SQL})"
