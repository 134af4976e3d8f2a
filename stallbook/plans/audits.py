"""Data quality checks on the source tables and reconciliations between reports."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.money import cast_decimals_to_double
from stallbook.operators import audits, reconciliation
from stallbook.operators.categories import products_with_category
from stallbook.operators.geolocation import zip_centroids
from stallbook.period import (
    DEFAULT_CUTOFF_DAY,
    DEFAULT_START_MONTH,
    ReportingPeriod,
    parse_day,
    parse_month,
)
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import materialize


def unmapped_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the states and categories that have no mapping, with the revenue for each."""
    sources = Sources(spark, source_dir)
    products = products_with_category(sources.products, sources.translations)
    return cast_decimals_to_double(
        audits.unmapped_codes(sources.items, sources.sellers, products)
    )


def join_row_count_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the row count after each lookup join in the delivery job, and fail if it changes."""
    sources = Sources(spark, source_dir)
    audit = audits.join_row_count_audit(
        sources.orders,
        sources.items,
        sources.sellers,
        sources.products,
        sources.translations,
        sources.customers,
        materialize(zip_centroids(sources.points)),
    )
    stored = Outputs(spark, output_dir).table("join_row_count_audit").write(audit)
    audits.validate_row_counts(stored)
    return stored


def broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphan foreign keys to orders, sellers, products, customers and zip prefixes."""
    sources = Sources(spark, source_dir)
    return audits.broken_references(
        sources.orders,
        sources.items,
        sources.sellers,
        sources.products,
        sources.customers,
        sources.points,
    )


def order_timeline_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag orders whose timestamps are missing, out of order or inconsistent with their status."""
    return audits.order_timeline_violations(Sources(spark, source_dir).orders)


def repeated_item_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate order items in the export and the excess revenue they add."""
    return cast_decimals_to_double(
        audits.repeated_item_rows(Sources(spark, source_dir).items)
    )


def month_close_restatement(
    spark: SparkSession, source_dir: str, *, month: str = DEFAULT_START_MONTH
) -> DataFrame:
    """Compare each seller's provisional sales for a month with its delivered-only sales."""
    closing_month = parse_month(month)
    sources = Sources(spark, source_dir)
    restated = reconciliation.month_close_restatement(
        sources.orders, sources.updates, sources.items, closing_month
    )
    return cast_decimals_to_double(restated)


def sales_delivery_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
) -> DataFrame:
    """Reconcile revenue between the sales and delivery reports by seller and month."""
    period = ReportingPeriod.parse(cutoff_day, start_month)
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        reconciliation.sales_delivery_reconciliation(
            sources.orders, sources.items, period
        )
    )


def legacy_boundary_impact(
    spark: SparkSession, source_dir: str, *, start_month: str = DEFAULT_START_MONTH
) -> DataFrame:
    """List the ledger rows that differ from ledgers published with the legacy period boundary."""
    month = parse_month(start_month)
    sources = Sources(spark, source_dir)
    return cast_decimals_to_double(
        reconciliation.legacy_boundary_impact(sources.orders, sources.items, month)
    )


def city_rule_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how each seller's distances would change if prefixes used their most frequent city."""
    sources = Sources(spark, source_dir)
    return reconciliation.city_rule_impact(
        sources.orders,
        sources.items,
        sources.sellers,
        sources.customers,
        sources.points,
    )


def export_feed_differences(
    spark: SparkSession, source_dir: str, *, export_day: str = "20180918"
) -> DataFrame:
    """Find mismatches between the order export and the change feed, which suggest lost updates."""
    export_date = parse_day(export_day)
    sources = Sources(spark, source_dir)
    return reconciliation.export_feed_differences(
        sources.orders, sources.updates, export_date
    )
