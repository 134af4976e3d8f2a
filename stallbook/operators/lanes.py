"""Delivery times per shipping lane, the route from a seller's state to a customer's state."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.columns import (
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
)
from stallbook.functions.calendar import days_between, start_of_day, is_in_date_range
from stallbook.functions.money import safe_divide
from stallbook.functions.status import (
    is_late_delivery,
    event_time_as_of,
    delivery_days,
    is_active_as_of,
)
from stallbook.operators.keyed import join_aggregated, deduplicate_by_key
from stallbook.operators.orders import filter_delivered, shipments
from stallbook.operators.quantiles import day_distribution, quantile
from stallbook.sources.scratch import materialize

LANE_KEYS = ("seller_state", "customer_state")

# Minimum sample size for a reliable lane baseline.
MIN_LANE_SHIPMENTS = 10

# Tukey's fence: an outlier exceeds the upper quartile by this many interquartile ranges.
IQR_MULTIPLIER = 1.5

# A shipment is slow once its transit time exceeds this percentile of recent deliveries.
TRANSIT_PERCENTILE = 90

# Grouping keys for each transit-time baseline, from most to least specific.
TRANSIT_BASELINE_KEYS = {
    "lane": LANE_KEYS,
    "destination": ("customer_state",),
    "marketplace": (),
}


def _shipments_with_lane(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    **metrics: Column
) -> DataFrame:
    """Return one row per order and seller, with its lane and the given order-level ``metrics``."""
    enriched_orders = orders.withColumns(metrics).join(customers, "customer_id", "left")
    shipments_df = shipments(
        enriched_orders.select("order_id", "customer_state", *metrics), items
    )
    return shipments_df.join(sellers, "seller_id", "left").select(
        "order_id", "seller_id", *LANE_KEYS, *metrics
    )


def lane_shipments(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per delivered order and seller, with its lane, delivery days and late flag."""
    delivered = filter_delivered(orders, PURCHASED_AT, DELIVERED_AT)
    return _shipments_with_lane(
        delivered,
        items,
        sellers,
        customers,
        dlv_time=delivery_days(),
        is_late=is_late_delivery(),
    )


def shipping_lane_performance(shipments_df: DataFrame) -> DataFrame:
    """Compute each lane's mean, exact median and p90 delivery days, and its late-delivery rate."""
    histogram = day_distribution(
        shipments_df,
        LANE_KEYS,
        "dlv_time",
        F.count("is_late").alias("n_promised"),
        F.count_if("is_late").alias("n_late"),
    )
    return histogram.groupBy(*LANE_KEYS).agg(
        F.sum("n_rows").alias("n_shipments"),
        safe_divide(F.sum(F.col("n_rows") * F.col("dlv_time")), F.sum("n_rows")).alias(
            "mean_days"
        ),
        quantile("dlv_time", 50).alias("median_days"),
        quantile("dlv_time", 90).alias("p90_days"),
        safe_divide(F.sum("n_late"), F.sum("n_promised")).alias("late_share"),
    )


def slow_delivery_outliers(shipments_df: DataFrame) -> DataFrame:
    """Return shipments whose delivery time exceeds their lane's upper Tukey fence."""
    shipments_df = materialize(shipments_df.drop("is_late"))
    quartiles = materialize(
        day_distribution(shipments_df, LANE_KEYS, "dlv_time")
        .filter(F.col("group_size") >= MIN_LANE_SHIPMENTS)
        .groupBy(*LANE_KEYS)
        .agg(
            quantile("dlv_time", 25).alias("q1_days"),
            quantile("dlv_time", 75).alias("q3_days"),
        )
    )
    upper_fence = F.col("q3_days") + IQR_MULTIPLIER * (
        F.col("q3_days") - F.col("q1_days")
    )
    return join_aggregated(shipments_df, quartiles, LANE_KEYS).filter(
        F.col("dlv_time") > upper_fence
    )


def slow_transit_warnings(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    cutoff: date,
    lookback_days: int,
) -> DataFrame:
    """Return shipments that are not yet overdue but have been in transit unusually long.

    ``usual_days`` is the 90th percentile transit time of deliveries on the same lane in the last
    ``lookback_days``. With too few deliveries, it falls back to the destination state, then the
    whole marketplace; ``basis`` names the baseline used. Events after ``cutoff`` are ignored.
    """
    delivered_at = event_time_as_of(DELIVERED_AT, cutoff)
    days_in_transit = days_between(
        SHIPPED_AT, F.coalesce(F.to_date(delivered_at), F.lit(cutoff))
    )
    is_recent = is_in_date_range(
        DELIVERED_AT, cutoff - timedelta(days=lookback_days - 1), cutoff
    )
    is_pending = delivered_at.isNull() & (
        F.col(ESTIMATED_DELIVERY_DATE) >= start_of_day(cutoff)
    )
    shipped_orders = orders.filter(
        is_active_as_of(cutoff) & (days_in_transit >= 0) & (is_recent | is_pending)
    )
    metrics = {
        "days_in_transit": days_in_transit,
        "days_left": F.when(
            is_pending, days_between(F.lit(cutoff), ESTIMATED_DELIVERY_DATE)
        ),
    }
    shipments_df = materialize(
        _shipments_with_lane(shipped_orders, items, sellers, customers, **metrics)
    )
    is_delivered = F.col("days_left").isNull()
    deliveries = shipments_df.filter(is_delivered).withColumn(
        "scope", _explode_transit_baselines()
    )
    has_min_samples = F.col("group_size") >= MIN_LANE_SHIPMENTS
    baselines = (
        day_distribution(deliveries, ["scope"], "days_in_transit")
        .filter(has_min_samples | (F.col("scope.basis") == "marketplace"))
        .groupBy("scope")
        .agg(quantile("days_in_transit", TRANSIT_PERCENTILE).alias("usual_days"))
    )
    pending = shipments_df.filter(~is_delivered).withColumn(
        "scope", _explode_transit_baselines()
    )
    matched = deduplicate_by_key(
        join_aggregated(pending, baselines, ["scope"]),
        ["order_id", "seller_id"],
        ["scope"],
    )
    slow_shipments = matched.filter(F.col("days_in_transit") > F.col("usual_days"))
    return slow_shipments.select(*shipments_df.columns, "usual_days", "scope.basis")


def _explode_transit_baselines() -> Column:
    """Explode to one row per ``TRANSIT_BASELINE_KEYS`` entry; the most specific sorts last."""
    scopes = (
        F.struct(
            F.lit(len(keys)).alias("detail"),
            F.lit(basis).alias("basis"),
            F.array(*keys).cast("array<string>").alias("states"),
        )
        for basis, keys in TRANSIT_BASELINE_KEYS.items()
    )
    return F.explode(F.array(*scopes))
