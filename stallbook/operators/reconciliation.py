"""Reconciliation reports that explain discrepancies between two views of the same orders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.columns import CUSTOMER_ZIP, PURCHASED_AT, SELLER_ZIP
from stallbook.functions.calendar import start_of_day, month_key, is_in_date_range
from stallbook.functions.money import coalesce_zero, safe_divide, total
from stallbook.functions.status import delivery_days, is_delivered
from stallbook.operators.changes import SEQUENCE_COLUMNS, get_latest_updates
from stallbook.operators.delivery import seller_to_customer_km
from stallbook.operators.geolocation import (
    CityRule,
    city_totals,
    resolve_cities,
    with_party_locations,
)
from stallbook.operators.keyed import deduplicate_by_key
from stallbook.operators.orders import filter_delivered, shipments, with_items
from stallbook.period import LEGACY_OPENING_DAY, ONE_DAY, ReportingPeriod, month_end
from stallbook.sources.schemas import ORDER_COLUMNS
from stallbook.sources.scratch import materialize

# Distances within this tolerance are treated as equal.
SAME_WITHIN_KM = 1.0


def month_close_restatement(
    orders: DataFrame, updates: DataFrame, items: DataFrame, month: date
) -> DataFrame:
    """Compare each seller's provisional sales for the month with those confirmed at month close.

    Provisional sales are the exported orders of any status. Confirmed sales are the orders that
    are delivered once the change feed is applied.
    """
    in_month = is_in_date_range(PURCHASED_AT, month, month_end(month))
    is_confirmed_sale = (is_delivered() & in_month).eqNullSafe(True)
    export_flags = orders.filter(in_month).select(
        "order_id", is_confirmed_sale.alias("as_exported")
    )
    update_flags = updates.select(
        "order_id", *SEQUENCE_COLUMNS, is_confirmed_sale.alias("as_updated")
    )
    joined = export_flags.join(
        deduplicate_by_key(update_flags, ["order_id"], SEQUENCE_COLUMNS),
        "order_id",
        "full",
    ).select(
        "order_id",
        F.col("as_exported").isNotNull().alias("provisional"),
        F.coalesce("as_updated", "as_exported").alias("confirmed"),
    )
    provisional = F.col("provisional")
    confirmed = F.col("confirmed")

    def build_measures(prefix: str, condition: Column) -> tuple[Column, Column]:
        n_orders = F.count_if(condition).alias(f"{prefix}_orders")
        return n_orders, total("amount", condition).alias(f"{prefix}_amount")

    return (
        shipments(joined.filter(provisional | confirmed), items)
        .groupBy("seller_id")
        .agg(
            *build_measures("provisional", provisional),
            *build_measures("confirmed", confirmed),
            *build_measures("dropped", provisional & ~confirmed),
        )
    )


def sales_delivery_reconciliation(
    orders: DataFrame, items: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Return the seller-months where the sales and delivery reports cover different rows."""
    in_sales = F.col("in_sales")
    in_delivery = F.col("in_delivery")
    flagged_orders = orders.select(
        "order_id",
        month_key(PURCHASED_AT).alias("refym"),
        period.is_reported().eqNullSafe(True).alias("in_sales"),
        is_delivered().alias("in_delivery"),
    )
    return (
        flagged_orders.filter(in_sales | in_delivery)
        .join(items, "order_id")
        .groupBy("refym", "seller_id")
        .agg(
            total("price", in_sales).alias("sales_amount"),
            total("price", in_delivery).alias("delivery_amount"),
            total("price", ~in_delivery).alias("sales_only_amount"),
            total("price", ~in_sales).alias("delivery_only_amount"),
            F.bool_or(in_sales != in_delivery).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def legacy_boundary_impact(
    orders: DataFrame, items: DataFrame, month: date
) -> DataFrame:
    """Return the ledger rows affected if the period starting in ``month`` uses the legacy boundary.

    Days before the legacy opening day then count as history: undelivered orders are excluded
    ('lost'), and missing amounts on delivered rows stay null ('null_amount').
    """
    last_day = month.replace(day=LEGACY_OPENING_DAY) - ONE_DAY
    has_null_amount = F.col("price").isNull() | F.col("freight_value").isNull()
    pre_boundary_orders = orders.filter(is_in_date_range(PURCHASED_AT, month, last_day))
    return (
        with_items(pre_boundary_orders, items)
        .filter(~is_delivered() | has_null_amount)
        .select(
            "order_id",
            "order_item_id",
            "seller_id",
            "order_status",
            PURCHASED_AT,
            coalesce_zero("price").alias("price"),
            coalesce_zero("freight_value").alias("freight_value"),
            F.when(is_delivered(), "null_amount").otherwise("lost").alias("effect"),
        )
    )


def city_rule_impact(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    points: DataFrame,
) -> DataFrame:
    """Return the seller-months whose distances depend on how zip prefixes are resolved to cities.

    ``n_changed`` counts the delivered items whose distance differs between the two rules, or is
    null under exactly one. Mean distance and days per km are reported for both rules.
    """
    totals = materialize(city_totals(points))
    deliveries = (
        filter_delivered(orders)
        .withColumns({"refym": month_key(PURCHASED_AT), "days": delivery_days()})
        .join(customers, "customer_id", "left")
        .join(items, "order_id")
        .join(sellers, "seller_id")
        .select("refym", "seller_id", "days", CUSTOMER_ZIP, SELLER_ZIP)
    )
    for rule in CityRule:
        geocoded = with_party_locations(
            deliveries, materialize(resolve_cities(totals, rule))
        )
        deliveries = geocoded.select(
            *deliveries.columns, seller_to_customer_km().alias(f"{rule}_km")
        )
    first_km = F.col("first_km")
    modal_km = F.col("modal_km")
    distance_differs = (first_km.isNull() != modal_km.isNull()) | (
        F.abs(first_km - modal_km) > SAME_WITHIN_KM
    )
    return (
        deliveries.groupBy("refym", "seller_id")
        .agg(
            F.count("*").alias("n_items"),
            F.count_if(distance_differs).alias("n_changed"),
            *(F.avg(f"{rule}_km").alias(f"{rule}_mean_km") for rule in CityRule),
            *(
                F.avg(safe_divide("days", f"{rule}_km")).alias(f"{rule}_days_per_km")
                for rule in CityRule
            ),
        )
        .filter(F.col("n_changed") > 0)
    )


def export_feed_differences(
    orders: DataFrame, updates: DataFrame, export_day: date
) -> DataFrame:
    """Return one row per order and column where the export and the change feed differ.

    The feed is read as of the start of ``export_day``. A mismatch means that an update was lost or
    that the export is stale. An order missing from the export is reported for order_id only.
    """
    latest_updates = get_latest_updates(
        updates.filter(F.col("changed_at") < start_of_day(export_day))
    )
    joined = latest_updates.alias("feed").join(
        orders.alias("export"),
        F.col("feed.order_id") == F.col("export.order_id"),
        "left",
    )
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"export.{name}").cast("string").alias("in_export"),
            F.col(f"feed.{name}").cast("string").alias("in_feed"),
        )
        for name in ORDER_COLUMNS
    ]
    is_exported = F.col("export.order_id").isNotNull()
    comparisons = F.when(is_exported, F.array(*column_structs)).otherwise(
        F.array(column_structs[0])
    )
    value_pairs = joined.select("feed.order_id", "update_id", F.inline(comparisons))
    return value_pairs.filter(~F.col("in_export").eqNullSafe(F.col("in_feed")))
