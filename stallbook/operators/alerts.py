"""Seller alerts for delivery issues, evaluated as of the end of a cutoff date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    SHIPPING_LIMIT_DATE,
    ESTIMATED_DELIVERY_DATE,
)
from stallbook.functions.calendar import days_between
from stallbook.functions.status import event_time_as_of, is_active_as_of
from stallbook.operators.orders import shipments
from stallbook.sources.scratch import materialize

# Maximum number of overdue orders listed in a notification.
MAX_ORDERS_IN_DIGEST = 5


def missed_deadline_columns(cutoff: date) -> dict[str, Column]:
    """Map each issue type to an (issue, due_date, days_late) struct, null if it doesn't apply.

    A delivery or carrier handover is 'late' if it happened after its deadline, and 'overdue' if
    it is still pending after its deadline.
    """
    delivered_at = event_time_as_of(DELIVERED_AT, cutoff)
    shipped_at = event_time_as_of(SHIPPED_AT, cutoff)
    deadlines = {
        "late_delivery": (ESTIMATED_DELIVERY_DATE, delivered_at),
        "overdue_delivery": (
            ESTIMATED_DELIVERY_DATE,
            F.when(delivered_at.isNull(), cutoff),
        ),
        "late_handover": (SHIPPING_LIMIT_DATE, shipped_at),
        "overdue_handover": (
            SHIPPING_LIMIT_DATE,
            F.when(delivered_at.isNull() & shipped_at.isNull(), cutoff),
        ),
    }

    def build_issue_column(issue: str, deadline_col: str, end_time: Column) -> Column:
        days_late = days_between(deadline_col, end_time)
        details = F.struct(
            F.lit(issue).alias("issue"),
            F.to_date(deadline_col).alias("due_date"),
            days_late.alias("days_late"),
        )
        return F.when(is_active_as_of(cutoff) & (days_late > 0), details)

    return {
        issue: build_issue_column(issue, *deadline)
        for issue, deadline in deadlines.items()
    }


def explode_delivery_issues(order_shipments: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per shipment and missed deadline, with issue, due_date and days_late."""
    issues = F.array(*missed_deadline_columns(cutoff).values())
    return order_shipments.select("*", F.inline(issues)).filter(
        F.col("issue").isNotNull()
    )


def delivery_issue_alerts(
    orders: DataFrame, items: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per order, seller and missed deadline. Itemless orders have a null seller."""
    active_orders = orders.filter(is_active_as_of(cutoff)).drop(
        "customer_id", APPROVED_AT
    )
    alerts = explode_delivery_issues(
        shipments(active_orders, items, keep_itemless=True), cutoff
    )
    return alerts.select("order_id", "seller_id", "issue", "due_date", "days_late")


def deadline_reminders(
    orders: DataFrame, items: DataFrame, cutoff: date, notice_days: int
) -> DataFrame:
    """Return one row per order, seller and open deadline within the next ``notice_days``."""
    open_orders = orders.filter(
        is_active_as_of(cutoff) & event_time_as_of(DELIVERED_AT, cutoff).isNull()
    ).select(
        "order_id",
        ESTIMATED_DELIVERY_DATE,
        event_time_as_of(SHIPPED_AT, cutoff).isNull().alias("is_with_seller"),
    )
    deadlines = {
        "handover": F.when(F.col("is_with_seller"), F.to_date(SHIPPING_LIMIT_DATE)),
        "delivery": F.to_date(ESTIMATED_DELIVERY_DATE),
    }
    return (
        shipments(open_orders, items)
        .withColumns(deadlines)
        .unpivot(
            ["order_id", "seller_id", "amount"], list(deadlines), "deadline", "due_date"
        )
        .withColumn("days_left", days_between(F.lit(cutoff), "due_date"))
        .filter(F.col("days_left").between(0, notice_days))
    )


def seller_alert_digest(orders: DataFrame, items: DataFrame, cutoff: date) -> DataFrame:
    """Summarize overdue deliveries per seller: count, max delay, value and most overdue orders."""
    days_late = missed_deadline_columns(cutoff)["overdue_delivery"]["days_late"]
    overdue_orders = orders.select("order_id", days_late.alias("days_late")).dropna()
    overdue_shipments = materialize(
        shipments(overdue_orders, items).drop("freight", SHIPPING_LIMIT_DATE)
    )
    totals = overdue_shipments.groupBy("seller_id").agg(
        F.count("*").alias("n_overdue"),
        F.max("days_late").alias("max_days_late"),
        F.sum("amount").alias("amount_at_risk"),
    )
    # Spark applies the top-k limit within each task before shuffling by seller.
    rank_window = Window.partitionBy("seller_id").orderBy(
        F.desc("days_late"), "order_id"
    )
    ranked_order_ids = F.sort_array(F.collect_list(F.struct("place", "order_id")))[
        "order_id"
    ]
    most_overdue = (
        overdue_shipments.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= MAX_ORDERS_IN_DIGEST)
        .groupBy("seller_id")
        .agg(F.array_join(ranked_order_ids, ",").alias("worst_orders"))
    )
    return totals.join(most_overdue, "seller_id")


def with_message(digest: DataFrame, day: date) -> DataFrame:
    """Add the notification text and a message ID that is unique per seller and day."""
    message = F.format_string(
        "Overdue orders: %d, worth %s and up to %d days late. Look into these first: %s.",
        "n_overdue",
        F.col("amount_at_risk").cast("string"),
        "max_days_late",
        "worst_orders",
    )
    message_id = F.concat(F.lit(f"{day:%Y%m%d}-"), "seller_id")
    return digest.withColumns({"message_id": message_id, "message": message})
