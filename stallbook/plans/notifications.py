"""Seller-facing outputs: daily alerts, the alert digest and the dashboard extracts."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.money import cast_decimals_to_double
from stallbook.operators import alerts, dashboard, lanes
from stallbook.operators.geolocation import prefix_locations
from stallbook.period import (
    DEFAULT_CUTOFF_DAY,
    DEFAULT_START_MONTH,
    ReportingPeriod,
    parse_day,
)
from stallbook.plans.delivery import DELIVERY_SOURCES
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.scratch import staged


def delivery_issue_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
) -> DataFrame:
    """Write alerts for late and overdue deliveries and carrier handovers as of the cutoff date.

    Each date has its own table, which a rerun for that date overwrites.
    """
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    table = Outputs(spark, output_dir).table(f"delivery_issue_alerts/{cutoff}")
    return table.write(
        alerts.delivery_issue_alerts(sources.orders, sources.items, cutoff)
    )


def deadline_reminders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    notice_days: int = 3,
) -> DataFrame:
    """Write daily reminders for handovers and deliveries that are due soon but not yet overdue."""
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    reminders = alerts.deadline_reminders(
        sources.orders, sources.items, cutoff, notice_days
    )
    table = Outputs(spark, output_dir).table(f"deadline_reminders/{cutoff}")
    return cast_decimals_to_double(table.write(reminders))


def slow_transit_warnings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    record_days: int = 365,
) -> DataFrame:
    """Write daily warnings for shipments that appear stalled in transit but aren't overdue yet."""
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    slow_shipments = lanes.slow_transit_warnings(
        sources.orders,
        sources.items,
        sources.sellers,
        sources.customers,
        cutoff,
        record_days,
    )
    return (
        Outputs(spark, output_dir)
        .table(f"slow_transit_warnings/{cutoff}")
        .write(slow_shipments)
    )


def seller_alert_digest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
) -> DataFrame:
    """Append one message per seller with overdue orders to the day's outbox, and return the outbox.

    A message may already have been sent, so a rerun only adds sellers not yet in the outbox.
    """
    cutoff = parse_day(cutoff_day)
    sources = Sources(spark, source_dir)
    outbox = Outputs(spark, output_dir).table(f"outbox/{cutoff}", file_format="json")
    digest = alerts.seller_alert_digest(sources.orders, sources.items, cutoff)
    unsent = (
        digest.join(outbox.read(), "seller_id", "left_anti")
        if outbox.exists()
        else digest
    )
    outbox.append(alerts.with_message(unsent, cutoff))
    return cast_decimals_to_double(outbox.read().select(*digest.columns))


def seller_dashboard_feed(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_day: str = DEFAULT_CUTOFF_DAY,
    start_month: str = DEFAULT_START_MONTH,
) -> DataFrame:
    """Write the dashboard's overview, category and alert extracts, and return the overview."""
    period = ReportingPeriod.parse(cutoff_day, start_month)
    sources = Sources(spark, source_dir)
    outputs = Outputs(spark, output_dir)
    sources.verify(*DELIVERY_SOURCES)

    def write_extract(name: str, df: DataFrame) -> DataFrame:
        # Sort by seller so that the dashboard's seller filter can skip most row groups.
        sorted_df = df.sortWithinPartitions("seller_id", "refym")
        return outputs.table(f"dashboard/{name}").write(sorted_df, period.as_note())

    order_tables = (sources.orders, sources.items)
    category_mix = dashboard.category_mix(
        *order_tables, sources.products, sources.translations, period
    )
    write_extract("categories", category_mix)
    locations = prefix_locations(sources.points)
    with staged(
        spark, dashboard.dated_shipments(*order_tables, sources.customers)
    ) as shipments:
        write_extract("alerts", dashboard.alert_list(shipments, period))
        overview = dashboard.overview(shipments, sources.sellers, locations, period)
        return cast_decimals_to_double(write_extract("overview", overview))
