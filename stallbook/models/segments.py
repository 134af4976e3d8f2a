"""Seller segmentation for account management."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.columns import DELIVERED_AT, ESTIMATED_DELIVERY_DATE, PURCHASED_AT
from stallbook.functions.money import safe_divide
from stallbook.functions.status import is_late_delivery, delivery_days
from stallbook.models.clustering import fit_centroids, nearest_centroid
from stallbook.operators.orders import filter_delivered, shipments
from stallbook.sources.scratch import materialize

# Convergence tolerance, in standard deviations.
_TOLERANCE = 0.002


def seller_segments(orders: DataFrame, items: DataFrame, n_segments: int) -> DataFrame:
    """Cluster sellers by shipment volume, order value, delivery time and late-delivery rate.

    Features are standardized for equal weight. Segments are numbered by ascending seller volume.
    """
    deliveries = filter_delivered(
        orders, PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_DATE
    ).select(
        "order_id",
        delivery_days().alias("days"),
        is_late_delivery().cast("int").alias("late"),
    )
    profiles = materialize(
        shipments(deliveries, items)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("n_shipments"),
            safe_divide(F.sum("amount"), F.count("*")).alias("mean_amount"),
            F.avg("days").alias("mean_days"),
            F.avg("late").alias("late_share"),
        )
    )
    features = {
        "size": F.log("n_shipments"),
        "value": F.log1p(F.greatest("mean_amount", F.lit(0))),
        "slowness": F.col("mean_days"),
        "lateness": F.col("late_share"),
    }
    feature_stats = profiles.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features.values())
    ).first()
    scaled = profiles.withColumns(
        {
            name: (feature - mean) / stddev if stddev else F.lit(0.0)
            for (name, feature), (mean, stddev) in zip(features.items(), feature_stats)
        }
    )
    centroids = fit_centroids(scaled, list(features), F.lit(1), n_segments, _TOLERANCE)
    return scaled.select(
        *profiles.columns, nearest_centroid(list(features), centroids).alias("segment")
    )
