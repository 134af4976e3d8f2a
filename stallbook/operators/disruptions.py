"""Detect weeks in which a state has an unusually high rate of missed delivery estimates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import DELIVERED_AT, ESTIMATED_DELIVERY_DATE
from stallbook.functions.calendar import start_of_day
from stallbook.functions.money import coalesce_zero, safe_divide
from stallbook.functions.status import is_late_delivery, is_unfulfillable

BASELINE_WEEKS = 8

# One-sided critical value at p = 0.001: one week in a thousand exceeds it by chance.
Z_SCORE_THRESHOLD = 3.09


def regional_delivery_disruptions(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Test each customer state's weekly missed-delivery rate against a trailing baseline.

    ``z_score`` is the pooled two-proportion z-test statistic. Orders are aggregated by week first,
    so each state's window partition holds only one row per calendar week.
    """
    week_start = F.date_sub(
        F.to_date(ESTIMATED_DELIVERY_DATE),
        F.weekday(F.to_date(ESTIMATED_DELIVERY_DATE)),
    )
    weekly_counts = (
        orders.filter(
            (F.col(ESTIMATED_DELIVERY_DATE) < start_of_day(cutoff))
            & ~is_unfulfillable()
        )
        .join(customers, "customer_id", "left")
        .groupBy("customer_state", week_start.alias("week_start"))
        .agg(
            F.count("*").alias("n_due"),
            F.count_if(F.col(DELIVERED_AT).isNull() | is_late_delivery()).alias(
                "n_missed"
            ),
        )
    )
    state_window = Window.partitionBy("customer_state").orderBy(
        F.unix_date("week_start")
    )
    baseline_window = state_window.rangeBetween(-7 * BASELINE_WEEKS, -1)
    pooled_rate = safe_divide(
        F.col("n_missed") + F.col("base_missed"), F.col("n_due") + F.col("base_due")
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (safe_divide(F.lit(1), "n_due") + safe_divide(F.lit(1), "base_due"))
    )
    rate_diff = safe_divide("n_missed", "n_due") - safe_divide(
        "base_missed", "base_due"
    )
    baseline_counts = {
        f"base_{name}": coalesce_zero(F.sum(f"n_{name}").over(baseline_window))
        for name in ("due", "missed")
    }
    return (
        weekly_counts.withColumns(baseline_counts)
        .withColumn("z_score", safe_divide(rate_diff, F.sqrt(variance)))
        .withColumn("disrupted", coalesce_zero("z_score") > Z_SCORE_THRESHOLD)
    )
