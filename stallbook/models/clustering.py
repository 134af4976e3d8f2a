"""K-means with no empty clusters and multiple initializations to avoid poor local optima."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.sources.scratch import staged

Centroids = list[list[float]]

_N_INITIALIZATIONS = 3
_MAX_STARTS = 12
_FIRST_STEPS = 300


def fit_centroids(
    df: DataFrame, features: Sequence[str], weight: Column, k: int, tolerance: float
) -> Centroids:
    """Return ``k`` sorted centroids, or the distinct points if there are at most ``k``.

    A run converges when no centroid moves by more than ``tolerance``. A run that reaches the
    iteration limit is discarded, and the limit is doubled for the next run.
    """
    weighted = df.groupBy(*features).agg(F.sum(weight).alias("weight"))
    with staged(df.sparkSession, weighted) as points:
        first_points = points.select(*features).head(k + 1)
        if len(first_points) <= k:
            return sorted(map(list, first_points))
        vectors = points.select(
            array_to_vector(F.array(*features)).alias("features"), "weight"
        )
        kmeans = KMeans(k=k, weightCol="weight", maxIter=_FIRST_STEPS, tol=tolerance)
        candidates = []
        for seed in range(_MAX_STARTS):
            # Add an init step per discarded run; wider sampling makes empty clusters less likely.
            model = (
                kmeans.setSeed(seed)
                .setInitSteps(2 + seed - len(candidates))
                .fit(vectors)
            )
            if model.summary.numIter >= kmeans.getMaxIter():
                kmeans.setMaxIter(2 * kmeans.getMaxIter())
            elif sum(size > 0 for size in model.summary.clusterSizes) == k:
                centroids = sorted(
                    centroid.tolist() for centroid in model.clusterCenters()
                )
                candidates.append((model.summary.trainingCost, centroids))
            if len(candidates) == _N_INITIALIZATIONS:
                break
    if not candidates:
        raise RuntimeError(
            f"none of {_MAX_STARTS} starts settled with all {k} clusters filled"
        )
    return min(candidates)[1]


def nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the index of the nearest centroid for each row."""
    distances = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2 for name, coord in zip(features, centroid)
            ).alias("distance"),
            F.lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return (
        F.array_min(F.array(*distances))["number"]
        if centroids
        else F.lit(None).cast("int")
    )
