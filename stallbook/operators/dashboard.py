"""Seller dashboard extracts, denormalized so that each screen can be served without joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    CATEGORY,
    CATEGORY_ENGLISH,
    CUSTOMER_ZIP,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from stallbook.functions.calendar import month_key, is_on_or_before
from stallbook.functions.money import safe_divide, total
from stallbook.functions.names import category_display_name, state_name
from stallbook.functions.status import (
    is_late_delivery,
    delivery_days,
    is_delivered,
    is_unfulfillable,
)
from stallbook.operators.alerts import missed_deadline_columns, explode_delivery_issues
from stallbook.operators.categories import with_category
from stallbook.operators.delivery import seller_to_customer_km
from stallbook.operators.geolocation import with_party_locations
from stallbook.operators.orders import shipments
from stallbook.period import ReportingPeriod

_SELLER_MONTH_KEYS = ["seller_id", "refym"]


def dated_shipments(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the overview and alerts input: one row per order and seller, with its purchase month.

    Orders without a purchase timestamp are excluded.
    """
    customer_lookup = customers.select("customer_id", CUSTOMER_UNIQUE_ID, CUSTOMER_ZIP)
    dated_orders = orders.filter(F.col(PURCHASED_AT).isNotNull()).join(
        customer_lookup, "customer_id", "left"
    )
    seller_shipments = shipments(dated_orders.drop("customer_id", APPROVED_AT), items)
    return seller_shipments.withColumn("refym", month_key(PURCHASED_AT))


def category_mix(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    period: ReportingPeriod,
) -> DataFrame:
    """Build the sales screen extract: each seller's monthly sales broken down by category."""
    reported_orders = orders.filter(period.is_reported()).withColumn(
        "refym", month_key(PURCHASED_AT)
    )
    # Each seller-month window partition has at most one row per category.
    monthly_total = F.sum("amount").over(Window.partitionBy(*_SELLER_MONTH_KEYS))
    return (
        with_category(reported_orders.join(items, "order_id"), products, translations)
        .groupBy(*_SELLER_MONTH_KEYS, CATEGORY, CATEGORY_ENGLISH)
        .agg(F.count("*").alias("n_units"), total("price").alias("amount"))
        .select(
            *_SELLER_MONTH_KEYS,
            CATEGORY,
            category_display_name().alias("display_name"),
            "n_units",
            "amount",
            safe_divide("amount", monthly_total).alias("share"),
        )
    )


def alert_list(seller_shipments: DataFrame, period: ReportingPeriod) -> DataFrame:
    """List delivery issues in ``dated_shipments``, with month and status, for the alerts screen."""
    return explode_delivery_issues(seller_shipments, period.cutoff).select(
        *_SELLER_MONTH_KEYS,
        "order_id",
        "order_status",
        "issue",
        "due_date",
        "days_late",
    )


def overview(
    seller_shipments: DataFrame,
    sellers: DataFrame,
    locations: DataFrame,
    period: ReportingPeriod,
) -> DataFrame:
    """Build the home screen extract: sales, shipping and alert metrics per seller and month.

    ``seller_shipments`` is the output of ``dated_shipments``. Sales metrics cover the orders in
    the purchase ledger. Shipping metrics cover orders delivered by the cutoff and count each
    order once, matching how sellers count them.
    """
    is_sale = period.is_reported()
    is_delivered_by_cutoff = is_delivered() & is_on_or_before(
        DELIVERED_AT, period.cutoff
    )
    missed_deadlines = missed_deadline_columns(period.cutoff)
    relevant_shipments = seller_shipments.filter(
        is_sale
        | is_delivered_by_cutoff
        | F.coalesce(*missed_deadlines.values()).isNotNull()
    )
    return (
        with_party_locations(
            relevant_shipments.join(sellers, "seller_id", "left"), locations
        )
        .groupBy(
            *_SELLER_MONTH_KEYS,
            "seller_city",
            state_name("seller_state").alias("state_name"),
        )
        .agg(
            F.count_if(is_sale).alias("n_orders"),
            F.count_distinct(F.when(is_sale, F.col(CUSTOMER_UNIQUE_ID))).alias(
                "n_customers"
            ),
            total("amount", is_sale).alias("amount"),
            total("amount", is_sale & ~is_delivered() & ~is_unfulfillable()).alias(
                "pending_amount"
            ),
            total("amount", is_sale & is_unfulfillable()).alias("lost_amount"),
            total("freight", is_sale).alias("freight"),
            F.count_if(is_delivered_by_cutoff).alias("n_delivered"),
            F.avg(F.when(is_delivered_by_cutoff, delivery_days())).alias("mean_days"),
            F.avg(F.when(is_delivered_by_cutoff, seller_to_customer_km())).alias(
                "mean_km"
            ),
            F.avg(
                F.when(is_delivered_by_cutoff, ~is_late_delivery()).cast("int")
            ).alias("on_time_rate"),
            *(
                F.count(deadline).alias(f"n_{issue}")
                for issue, deadline in missed_deadlines.items()
            ),
        )
    )
