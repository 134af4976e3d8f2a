"""Column expressions for order status and dates. Status comparisons always use exact matching."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.columns import DELIVERED_AT, ESTIMATED_DELIVERY_DATE, PURCHASED_AT
from stallbook.functions.calendar import days_between, is_on_or_before

DELIVERED = "delivered"
UNFULFILLABLE_STATUSES = ("canceled", "unavailable")


def is_delivered() -> Column:
    """Return whether the status is 'delivered'; false if the status is null."""
    return F.col("order_status").eqNullSafe(DELIVERED)


def is_unfulfillable() -> Column:
    """Return whether the status is 'canceled' or 'unavailable'; false if the status is null."""
    return F.col("order_status").isNotNull() & F.col("order_status").isin(
        *UNFULFILLABLE_STATUSES
    )


def is_active_as_of(cutoff: date) -> Column:
    """Return whether the order was placed by ``cutoff`` and is not unfulfillable."""
    return is_on_or_before(PURCHASED_AT, cutoff) & ~is_unfulfillable()


def event_time_as_of(ts_col: str, cutoff: date) -> Column:
    """Return the event timestamp if it falls on or before ``cutoff``, otherwise null."""
    return F.when(is_on_or_before(ts_col, cutoff), F.col(ts_col))


def delivery_days() -> Column:
    """Return signed calendar days from purchase to customer delivery."""
    return days_between(PURCHASED_AT, DELIVERED_AT)


def is_late_delivery() -> Column:
    """Return whether delivery was after the estimated date; null if either date is null."""
    return days_between(ESTIMATED_DELIVERY_DATE, DELIVERED_AT) > 0
