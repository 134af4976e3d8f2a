"""Choose delivery hub locations by clustering demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.models.clustering import fit_centroids, nearest_centroid

# About 100 m.
_TOLERANCE_DEGREES = 0.001


def assign_hubs(demand: DataFrame, n_hubs: int) -> DataFrame:
    """Assign each zip prefix from ``prefix_demand`` to its nearest hub.

    Each hub is the centroid of its prefixes, weighted by order count. Distance is Euclidean,
    measured in degrees.
    """
    coord_cols = ["lat", "lng"]
    centroids = fit_centroids(
        demand, coord_cols, F.col("n_orders"), n_hubs, _TOLERANCE_DEGREES
    )
    hub_coords = F.lit(centroids).cast("array<array<double>>")[F.col("hub_id")]
    assigned = demand.withColumn("hub_id", nearest_centroid(coord_cols, centroids))
    return assigned.withColumns({"hub_lat": hub_coords[0], "hub_lng": hub_coords[1]})
