"""Lloyd's k-means in two dimensions, with given initial centroids and a fixed number of iterations.

MLlib's DataFrame k-means uses its own random initialization. Supplying the initial centroids makes
the result reproducible and keeps cluster ids stable across runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from farelake.operators.frames import cached, create_local_dataframe

Centre = tuple[float, float]

_RESULT_SCHEMA = "centre int, x double, y double, points long"


def k_means(
    points: DataFrame, initial_centroids: Sequence[Centre], iterations: int
) -> DataFrame:
    """Cluster ``(x, y)`` rows. Returns each cluster's 1-based ``centre`` id, centroid and number of ``points``.

    Ties go to the lowest id, and an empty cluster keeps its centroid. Each iteration is one pass
    over the cached points that collects one row per cluster to the driver.
    """
    centroids = list(initial_centroids)
    cluster_sizes = {}
    with cached(points.select("x", "y")) as cached_df:
        for _ in range(iterations if centroids else 0):
            means = (
                _assign_clusters(cached_df, centroids)
                .groupBy("centre")
                .agg(avg("x"), avg("y"), count("*"))
                .collect()
            )
            cluster_sizes = {cluster_id: size for cluster_id, _, _, size in means}
            for cluster_id, x, y, _ in means:
                centroids[cluster_id - 1] = (x, y)
    rows = [
        (cluster_id, x, y, cluster_sizes.get(cluster_id, 0))
        for cluster_id, (x, y) in enumerate(centroids, 1)
    ]
    return create_local_dataframe(points.sparkSession, rows, _RESULT_SCHEMA)


def _assign_clusters(points: DataFrame, centroids: Sequence[Centre]) -> DataFrame:
    """Assign points to their nearest centroid. One SQL expression builds much faster than many Column operations."""
    squared_distances = ", ".join(
        f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)"
        for x, y in centroids
    )
    distances_df = points.selectExpr("x", "y", f"array({squared_distances}) AS squares")
    return distances_df.selectExpr(
        "x", "y", "array_position(squares, array_min(squares)) AS centre"
    )
