"""Approximate aggregates from mergeable, bounded-size sketches, for when exact ones are costly."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import DELIVERED_AT, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from stallbook.functions.calendar import month_key, seconds_between
from stallbook.operators.orders import (
    confirmed_items,
    filter_delivered,
    with_known_person,
    shipments,
)

# 2^13 HyperLogLog buckets: a standard error of about 1.2% in at most 8 KB.
HLL_LG_CONFIG_K = 13

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = (50, 90, 99)

# Per-task sketches are merged in this many groups first, so no task has to merge them all.
_N_MERGE_GROUPS = 256


def _person_hll_sketch() -> Column:
    # The sketch ignores empty strings, so hash the id to count an empty id like any other.
    return F.hll_sketch_agg(F.xxhash64(CUSTOMER_UNIQUE_ID), HLL_LG_CONFIG_K).alias(
        "persons"
    )


def seller_customer_sketches(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count confirmed items and build an HLL sketch of customers per seller and month."""
    return (
        confirmed_items(with_known_person(orders, customers), items)
        .groupBy("seller_id", month_key(PURCHASED_AT).alias("refym"))
        .agg(F.count("*").alias("n_items"), _person_hll_sketch())
    )


def seller_customer_estimates(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct customers per seller by month, year and all time."""
    periods = F.array("refym", F.substring("refym", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("seller_id", "period")
        .agg(
            F.sum("n_items").alias("n_items"),
            F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("approx_customers"),
        )
    )


def approx_rolling_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute rolling 30-day orders and estimated distinct customers per customer state and day."""
    daily_window = Window.partitionBy("customer_state").orderBy(
        F.unix_date("purchase_date")
    )
    window_30d = daily_window.rangeBetween(-29, 0)
    return (
        orders.join(customers, "customer_id")
        .filter(F.col(PURCHASED_AT).isNotNull() & F.col(CUSTOMER_UNIQUE_ID).isNotNull())
        .groupBy("customer_state", F.to_date(PURCHASED_AT).alias("purchase_date"))
        .agg(F.count("*").alias("n_orders"), _person_hll_sketch())
        .select(
            "customer_state",
            "purchase_date",
            F.sum("n_orders").over(window_30d).alias("n_orders_30d"),
            F.hll_sketch_estimate(F.hll_union_agg("persons").over(window_30d)).alias(
                "approx_customers_30d"
            ),
        )
    )


def approx_delivery_percentiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate each seller's median and tail percentiles of purchase-to-delivery seconds."""
    seconds = (
        F.floor(seconds_between(PURCHASED_AT, DELIVERED_AT))
        .cast("long")
        .alias("seconds")
    )
    delivery_times = (
        filter_delivered(orders)
        .filter(F.col(DELIVERED_AT) >= F.col(PURCHASED_AT))
        .select("order_id", seconds)
    )
    estimates = F.percentile_approx(
        "seconds", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        shipments(delivery_times, items)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("n_shipments"),
            *(estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)),
        )
    )


def approx_best_selling_products(items: DataFrame, min_share: float) -> DataFrame:
    """Find products with roughly ``min_share`` or more of all units using a frequent-items sketch.

    The sketch never undercounts, and is sized to overcount by less than half of ``min_share``.
    Every product at or above the threshold is therefore returned, and none below half of it.
    """
    max_items_tracked = math.ceil(8 / min_share)
    k = math.ceil(2 / min_share)

    def call_top_k(step: str, column: str, size: int) -> Column:
        return F.call_function(f"approx_top_k_{step}", F.col(column), F.lit(size))

    # The final merge groups by a constant, so empty input yields no rows instead of a null sketch.
    return (
        items.groupBy(F.spark_partition_id() % _N_MERGE_GROUPS)
        .agg(
            call_top_k("accumulate", "product_id", max_items_tracked).alias("top"),
            F.count("*").alias("n_units"),
        )
        .groupBy(F.lit(True))
        .agg(
            call_top_k("combine", "top", max_items_tracked).alias("top"),
            F.sum("n_units").alias("total_units"),
        )
        .select(F.inline(call_top_k("estimate", "top", k)), "total_units")
        .toDF("product_id", "approx_units", "total_units")
        .filter(F.col("approx_units") / F.col("total_units") >= min_share)
    )
