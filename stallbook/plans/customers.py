"""Customer analytics reports for seller marketing campaigns."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.money import cast_decimals_to_double
from stallbook.operators import customers
from stallbook.period import DEFAULT_CUTOFF_DAY, parse_day
from stallbook.sources.catalog import Sources


def customer_rfm_scores(
    spark: SparkSession, source_dir: str, *, cutoff_day: str = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """Assign each customer relative recency, frequency and monetary (RFM) scores from 1 to 5."""
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        customers.customer_rfm_scores(
            sources.orders, sources.items, sources.customers, cutoff
        )
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the customers in each first-purchase monthly cohort who buy again in later months."""
    sources = Sources(spark, source_dir)
    return customers.customer_cohort_retention(sources.orders, sources.customers)


def seller_new_and_returning_customers(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Split each seller's monthly customer count and revenue by new and returning customers."""
    sources = Sources(spark, source_dir)
    breakdown = customers.seller_new_and_returning_customers(
        sources.orders, sources.items, sources.customers
    )
    return cast_decimals_to_double(breakdown)


def seller_lapsed_customers(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    quiet_days: int = 180,
) -> DataFrame:
    """List each seller's lapsed repeat customers and whether they still buy from other sellers."""
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    lapsed = customers.seller_lapsed_customers(
        sources.orders, sources.items, sources.customers, cutoff, quiet_days
    )
    return cast_decimals_to_double(lapsed)


def repurchase_after_late_delivery(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    horizon_days: int = 180,
) -> DataFrame:
    """Compare repurchase rates after late and on-time first deliveries."""
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    return customers.repurchase_after_late_delivery(
        sources.orders, sources.customers, cutoff, horizon_days
    )
