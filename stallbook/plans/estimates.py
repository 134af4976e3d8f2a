"""Approximate reports with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators import sketches
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs


def approx_seller_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly seller sketches and estimate distinct customers by month, year and overall."""
    sources = Sources(spark, source_dir)
    monthly = sketches.seller_customer_sketches(
        sources.orders, sources.items, sources.customers
    )
    stored = Outputs(spark, output_dir).table("seller_customer_sketches").write(monthly)
    return sketches.seller_customer_estimates(stored)


def approx_rolling_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the rolling 30-day distinct customer count by day and customer state."""
    sources = Sources(spark, source_dir)
    return sketches.approx_rolling_customers(sources.orders, sources.customers)


def approx_delivery_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each seller's median and tail delivery times at any order volume."""
    sources = Sources(spark, source_dir)
    return sketches.approx_delivery_percentiles(sources.orders, sources.items)


def approx_best_selling_products(
    spark: SparkSession, source_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: products whose estimated share of units sold reaches ``min_share``."""
    return sketches.approx_best_selling_products(
        Sources(spark, source_dir).items, min_share
    )
