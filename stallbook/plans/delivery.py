"""The delivery job (fact table export and monthly summary) and related reports."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.money import cast_decimals_to_double
from stallbook.operators import delivery, disruptions, fulfilment, lanes
from stallbook.operators.geolocation import CityRule, zip_centroids
from stallbook.operators.orders import filter_delivered
from stallbook.period import DEFAULT_CUTOFF_DAY, parse_day
from stallbook.plans.sales import LEDGER_SOURCES, build_order_lines
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import materialize, staged
from stallbook.sources.stored import StoredTable

DELIVERY_SOURCES = (*LEDGER_SOURCES, "geolocation")


def build_deliveries(
    sources: Sources, orders: DataFrame, items: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return the delivered items of ``orders`` with distances, for summaries without categories."""
    geocoded = delivery.delivered_items(
        orders, items, sources.sellers, sources.customers, centroids
    )
    return delivery.with_distance(geocoded)


def build_delivery_fact(sources: Sources, centroids: DataFrame) -> DataFrame:
    """Build the delivery fact table from ``sources``, with coordinates from ``centroids``."""
    order_lines = build_order_lines(sources, filter_delivered(sources.orders))
    return delivery.delivery_fact(order_lines, sources.translations, centroids)


def centroids_table(outputs: Outputs, rule: CityRule) -> StoredTable:
    """Return the table of centroids used by the delivery summary, which later merges reuse."""
    return outputs.table(f"delivery_centroids/{rule}")


def city_rule_metadata(rule: CityRule) -> dict:
    """Return the table metadata that records which city rule a delivery summary uses."""
    return {"city_rule": str(rule)}


def export_table(outputs: Outputs) -> StoredTable:
    """Return the CSV export table for deliveries with distances."""
    return outputs.table("delivery_distance_export", file_format="csv")


def summary_table(outputs: Outputs) -> StoredTable:
    """Return the seller delivery summary table, partitioned by month."""
    return outputs.table("seller_monthly_delivery", partition_by="refym")


def _export_deliveries(outputs: Outputs, deliveries: DataFrame) -> DataFrame:
    exported = export_table(outputs).write(deliveries)
    exported.createOrReplaceTempView("delivery_distance_export")
    return exported


def delivery_fact(
    spark: SparkSession, source_dir: str, *, city_rule: CityRule = CityRule.FIRST
) -> DataFrame:
    """Return delivered items with lead times and coordinates, and register them as a temp view."""
    sources = Sources(spark, source_dir)
    fact = build_delivery_fact(
        sources, materialize(zip_centroids(sources.points, city_rule))
    )
    fact.createOrReplaceTempView("delivery_fact")
    return cast_decimals_to_double(fact)


def delivery_distance_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    city_rule: CityRule = CityRule.FIRST,
) -> DataFrame:
    """Export the delivery fact table with distances as CSV, and return the data read back."""
    sources = Sources(spark, source_dir)
    sources.verify(*DELIVERY_SOURCES)
    with staged(spark, zip_centroids(sources.points, city_rule)) as centroids:
        deliveries = delivery.with_distance(build_delivery_fact(sources, centroids))
        return cast_decimals_to_double(
            _export_deliveries(Outputs(spark, output_dir), deliveries)
        )


def seller_monthly_delivery(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    city_rule: CityRule = CityRule.FIRST,
) -> DataFrame:
    """Export the delivery fact table, and write each seller's monthly lead times and totals."""
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    sources.verify(*DELIVERY_SOURCES)
    centroids = centroids_table(outputs, city_rule).write(
        zip_centroids(sources.points, city_rule)
    )
    fact = delivery.with_distance(build_delivery_fact(sources, centroids))
    with staged(spark, fact) as deliveries, ThreadPoolExecutor(1) as pool:
        export_future = pool.submit(
            inheritable_thread_target(spark)(_export_deliveries), outputs, deliveries
        )
        summary = delivery.seller_monthly_delivery(deliveries)
        stored = summary_table(outputs).write(summary, city_rule_metadata(city_rule))
        export_future.result()
    return cast_decimals_to_double(stored)


def delivery_by_distance_band(
    spark: SparkSession, source_dir: str, *, band_km: int = 250
) -> DataFrame:
    """Aggregate delivery time and freight by month and distance band."""
    sources = Sources(spark, source_dir)
    centroids = materialize(zip_centroids(sources.points))
    deliveries = build_deliveries(sources, sources.orders, sources.items, centroids)
    return delivery.delivery_by_distance_band(deliveries, band_km)


def delivery_time_curve(
    spark: SparkSession, source_dir: str, *, cutoff_day: str = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """Compute the time-to-delivery curve for each month's orders, accounting for open orders."""
    return fulfilment.delivery_time_curve(
        Sources(spark, source_dir).orders, parse_day(cutoff_day)
    )


def regional_delivery_disruptions(
    spark: SparkSession, source_dir: str, *, cutoff_day: str = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """Find the weeks in which late deliveries to a customer state spike above earlier levels."""
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    return disruptions.regional_delivery_disruptions(
        sources.orders, sources.customers, cutoff
    )


def _lane_shipments(sources: Sources) -> DataFrame:
    return lanes.lane_shipments(
        sources.orders, sources.items, sources.sellers, sources.customers
    )


def shipping_lane_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare delivery times and lateness by shipping lane (seller state to customer state)."""
    return lanes.shipping_lane_performance(_lane_shipments(Sources(spark, source_dir)))


def slow_delivery_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find deliveries that took far longer than usual for their lane, to support claims."""
    return lanes.slow_delivery_outliers(_lane_shipments(Sources(spark, source_dir)))


def seller_on_time_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each seller's on-time performance, delay attribution and rank within its state."""
    sources = Sources(spark, source_dir)
    return fulfilment.seller_on_time_scorecard(
        sources.orders, sources.items, sources.sellers
    )


def order_fulfilment_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each seller's monthly order funnel: approval, carrier handover and delivery."""
    sources = Sources(spark, source_dir)
    return fulfilment.order_fulfilment_funnel(sources.orders, sources.items)


def seller_daily_backlog(
    spark: SparkSession, source_dir: str, *, cutoff_day: str = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """Count the paid orders awaiting carrier handover, by seller and day."""
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    return fulfilment.seller_daily_backlog(sources.orders, sources.items, cutoff)


def seller_late_streaks(
    spark: SparkSession, source_dir: str, *, min_length: int = 3
) -> DataFrame:
    """Find streaks of consecutive orders for which a seller missed the shipping deadline."""
    sources = Sources(spark, source_dir)
    return fulfilment.seller_late_streaks(sources.orders, sources.items, min_length)


def seller_record_at_purchase(
    spark: SparkSession, source_dir: str, *, record_days: int = 90
) -> DataFrame:
    """Enrich each order with its seller's recent delivery history as of the purchase date."""
    sources = Sources(spark, source_dir)
    return fulfilment.seller_record_at_purchase(
        sources.orders, sources.items, record_days
    )
