"""Sales trends per seller.

Sales are aggregated by day or month before any window is applied. A seller's window partition
then holds at most one row per calendar day, regardless of sales volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from stallbook.functions.calendar import month_key, month_start, is_in_date_range
from stallbook.functions.money import safe_divide, total
from stallbook.operators.orders import (
    confirmed_items,
    filter_delivered,
    shipments,
    with_person,
)
from stallbook.period import ONE_DAY
from stallbook.sources.scratch import materialize


def seller_month_to_date(
    orders: DataFrame, items: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Compare month-to-date sales with the same days of the prior month, for any order status."""
    current_start = cutoff.replace(day=1)
    prior_end = current_start - ONE_DAY
    prior_cutoff = prior_end.replace(day=min(cutoff.day, prior_end.day))
    in_current = is_in_date_range(PURCHASED_AT, current_start, cutoff)
    in_prior = is_in_date_range(PURCHASED_AT, prior_end.replace(day=1), prior_cutoff)
    period_orders = with_person(orders.filter(in_current | in_prior), customers)
    period_totals = (
        shipments(
            period_orders.select(
                "order_id", CUSTOMER_UNIQUE_ID, in_current.alias("is_current")
            ),
            items,
        )
        .groupBy("seller_id", "is_current")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct(CUSTOMER_UNIQUE_ID).alias("customers"),
            F.sum("amount").alias("amount"),
        )
    )
    pivot_aggs = [
        total(measure, F.col("is_current") == is_current).alias(f"{prefix}_{measure}")
        for prefix, is_current in (("mtd", True), ("prior", False))
        for measure in ("orders", "customers", "amount")
    ]
    seller_totals = period_totals.groupBy("seller_id").agg(*pivot_aggs)
    return seller_totals.withColumn(
        "amount_ratio", safe_divide("mtd_amount", "prior_amount")
    )


def seller_daily_sales_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily confirmed revenue per seller, with 7-day, 28-day and month-to-date totals."""
    order_dates = filter_delivered(orders, PURCHASED_AT).select(
        "order_id", F.to_date(PURCHASED_AT).alias("purchase_date")
    )
    daily_sales = (
        shipments(order_dates, items)
        .groupBy("seller_id", "purchase_date")
        .agg(F.count("*").alias("n_orders"), F.sum("amount").alias("amount"))
    )
    daily_window = Window.partitionBy("seller_id").orderBy(F.unix_date("purchase_date"))
    mtd_window = Window.partitionBy("seller_id", month_start("purchase_date"))
    return daily_sales.withColumns(
        {
            "amount_7d": F.sum("amount").over(daily_window.rangeBetween(-6, 0)),
            "amount_28d": F.sum("amount").over(daily_window.rangeBetween(-27, 0)),
            "amount_mtd": F.sum("amount").over(mtd_window.orderBy("purchase_date")),
        }
    )


def seller_sales_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each seller's MoM and YoY confirmed revenue ratios, zero-filling missing months."""
    monthly_window = Window.partitionBy("seller_id").orderBy("month")
    gap_end = F.coalesce(
        F.add_months(F.lead("month").over(monthly_window), -1), "month"
    )
    active_months = (
        confirmed_items(orders, items)
        .groupBy("seller_id", month_start(PURCHASED_AT).alias("month"))
        .agg(total("price").alias("amount"))
        .withColumn("span", F.sequence("month", gap_end, F.expr("INTERVAL 1 MONTH")))
    )
    filled_months = active_months.select(
        "seller_id", "amount", F.posexplode("span").alias("months_idle", "month")
    ).withColumn(
        "amount", F.when(F.col("months_idle") == 0, F.col("amount")).otherwise(0)
    )
    return filled_months.select(
        "seller_id",
        month_key("month").alias("refym"),
        "amount",
        F.lag("amount", 1).over(monthly_window).alias("prior_month_amount"),
        F.lag("amount", 12).over(monthly_window).alias("prior_year_amount"),
    ).withColumns(
        {
            "month_ratio": safe_divide("amount", "prior_month_amount"),
            "year_ratio": safe_divide("amount", "prior_year_amount"),
        }
    )


def seller_revenue_bridge(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Decompose each seller's monthly revenue change into price, volume and assortment effects.

    Products sold in both months count as retained. For these, ``price_index`` is a Paasche index
    and ``volume_index`` a Laspeyres index, so the two multiply to their revenue ratio.
    """
    product_sales = materialize(
        confirmed_items(orders, items.dropna(subset=["price"]))
        .groupBy("seller_id", "product_id", month_start(PURCHASED_AT).alias("month"))
        .agg(F.sum("price").alias("amount"), F.count("*").alias("units"))
    )
    (latest_month,) = product_sales.agg(F.max("month")).first()
    prior_sales = product_sales.withColumn("month", F.add_months("month", 1)).filter(
        F.col("month") <= latest_month
    )
    prior_sales = prior_sales.withColumnsRenamed(
        {"amount": "prior_amount", "units": "prior_units"}
    )
    is_retained = F.col("units").isNotNull() & F.col("prior_units").isNotNull()
    amount_at_prior_prices = total(
        safe_divide(F.col("units") * F.col("prior_amount"), "prior_units")
    )
    return (
        product_sales.join(prior_sales, ["seller_id", "product_id", "month"], "full")
        .groupBy("seller_id", month_key("month").alias("refym"))
        .agg(
            total("amount").alias("amount"),
            total("prior_amount").alias("prior_amount"),
            total("amount", ~is_retained).alias("gained_amount"),
            total("prior_amount", ~is_retained).alias("lost_amount"),
            amount_at_prior_prices.alias("kept_at_prior_prices"),
            safe_divide(total("amount", is_retained), amount_at_prior_prices).alias(
                "price_index"
            ),
            safe_divide(
                amount_at_prior_prices, total("prior_amount", is_retained)
            ).alias("volume_index"),
        )
    )
