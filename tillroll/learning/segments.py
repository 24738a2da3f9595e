"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, log1p

from tillroll.analytics.customers import compute_rfm_metrics
from tillroll.workspace import materialize_with_metrics

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def assign_rfm_segments(
    lines: DataFrame, as_of_date: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, numbered from 0 for the lowest spenders.

    The metrics are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    rfm_metrics = compute_rfm_metrics(lines, as_of_date).withColumn(
        "recency_days", expr("greatest(recency_days, 0)")
    )
    customers, moments = materialize_with_metrics(
        rfm_metrics,
        **{
            f"mean_{name}": expr(f"coalesce(avg(log1p({name})), 0D)")
            for name in _RFM_COLUMNS
        },
        **{
            f"spread_{name}": expr(f"stddev_pop(log1p({name}))")
            for name in _RFM_COLUMNS
        },
    )
    standardized = [
        (log1p(name) - moments[f"mean_{name}"]) / (moments[f"spread_{name}"] or 1.0)
        for name in _RFM_COLUMNS
    ]
    points = customers.withColumn("point", array(*standardized))
    if moments["spread_monetary"] is None:
        return customers.withColumn("segment", lit(0))
    features = points.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3).fit(features)
    centroids = _fill_empty_segments(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    return points.withColumn(
        "segment", _find_nearest_centroid(centroids)["segment"]
    ).drop("point")


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` from ``point`` to its nearest centroid, and that centroid's ``segment``."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _fill_empty_segments(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Reseed each empty cluster at the point furthest from its centroid, and return the centroids sorted by spend."""
    while True:
        assigned = points.select(
            "point", _find_nearest_centroid(centroids).alias("nearest")
        ).select("point", "nearest.*")
        nonempty_clusters = (
            assigned.groupBy("segment")
            .agg(expr("max(struct(distance, point)) AS furthest"))
            .collect()
        )
        centroids = sorted(
            (centroids[row.segment] for row in nonempty_clusters),
            key=lambda centroid: centroid[::-1],
        )
        distance, point = max(row.furthest for row in nonempty_clusters)
        if len(centroids) == num_segments or distance == 0:
            return centroids
        centroids.append(point)
