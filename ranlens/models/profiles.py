"""Cluster tracking areas by daily load profile using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ranlens.workspace import materialize

_SEEDS = range(20)


def build_daily_profiles(events: DataFrame, min_events: int = 100) -> DataFrame:
    """Return the event count, ``peak_hour`` and 24 hourly ``shares`` per area with enough events."""
    hourly_counts = ", ".join(
        f"sum(if(local_hour = {hour}, count, 0))" for hour in range(24)
    )
    return (
        events.filter("tac IS NOT NULL")
        .groupBy("tac", "local_hour")
        .count()
        .groupBy("tac")
        .agg(
            F.sum("count").alias("event_count"),
            expr(f"array({hourly_counts}) AS hours"),
        )
        .filter(col("event_count") >= min_events)
        .selectExpr(
            "tac",
            "event_count",
            "int(array_position(hours, array_max(hours))) - 1 AS peak_hour",
            "transform(hours, n -> n / event_count) AS shares",
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Replace ``shares`` with a ``cluster_no`` and the Euclidean ``centre_distance``.

    Clusters are numbered by the hour at which their centre peaks, earliest first.
    """
    profiles = materialize(profiles)
    vectors = [
        shares
        for (shares,) in profiles.select("shares").distinct().take(num_clusters + 1)
    ]
    if len(vectors) > num_clusters:
        vectors = [
            centre.tolist()
            for centre in _fit_kmeans(profiles, num_clusters).clusterCenters()
        ]
    centres = sorted(vectors, key=lambda centre: (centre.index(max(centre)), centre))
    distances = ", ".join(map(_distance_sql, centres))
    return profiles.selectExpr(
        "*", f"CAST(array({distances}) AS ARRAY<DOUBLE>) AS d"
    ).selectExpr(
        "* EXCEPT (shares, d)",
        "int(array_position(d, array_min(d))) - 1 AS cluster_no",
        "array_min(d) AS centre_distance",
    )


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with the next seed if any cluster is empty."""
    vectors = profiles.select(array_to_vector("shares").alias("features"))
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=500, tol=1e-12).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model


def _distance_sql(centre: list[float]) -> str:
    centre_sql = f"array({', '.join(f'{share!r}D' for share in centre)})"
    squared_diffs = f"zip_with(shares, {centre_sql}, (a, b) -> pow(a - b, 2))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
