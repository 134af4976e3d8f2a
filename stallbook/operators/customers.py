"""Customer segmentation, retention and churn. Customers are keyed by ``customer_unique_id``."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.columns import DELIVERED_AT, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from stallbook.functions.calendar import (
    days_between,
    month_key,
    month_start,
    is_on_or_before,
)
from stallbook.functions.money import safe_divide, total
from stallbook.functions.status import is_late_delivery, is_delivered
from stallbook.operators.keyed import join_aggregated
from stallbook.operators.orders import (
    confirmed_items,
    filter_delivered,
    with_known_person,
    shipments,
    with_person,
)
from stallbook.operators.quantiles import distribution, quantile
from stallbook.sources.scratch import materialize

_QUINTILE_PERCENTS = (20, 40, 60, 80)


def customer_rfm_scores(
    orders: DataFrame, items: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value; ties score equally.

    A score is 1 plus the number of full quintiles of customers who rank strictly lower. This
    equals the number of exact quintile boundaries below the customer's value, so twelve
    boundaries replace three global rankings.
    """
    delivered_orders = with_known_person(
        filter_delivered(orders).filter(is_on_or_before(PURCHASED_AT, cutoff)),
        customers,
    )
    order_amounts = items.groupBy("order_id").agg(F.sum("price").alias("amount"))
    customer_metrics = materialize(
        delivered_orders.join(order_amounts, "order_id", "left")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            days_between(F.max(PURCHASED_AT), F.lit(cutoff)).alias("recency_days"),
            F.count("*").alias("n_orders"),
            total("amount").alias("amount"),
        )
    )
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("n_orders"),
        "m_score": F.col("amount"),
    }
    unpivoted = customer_metrics.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    quintiles = F.array(*(quantile("merit", percent) for percent in _QUINTILE_PERCENTS))
    quintiles_by_score = (
        distribution(unpivoted, ["score"], "merit").groupBy("score").agg(quintiles)
    )
    boundaries = dict(quintiles_by_score.collect())

    def compute_score(name: str) -> Column:
        comparisons = [
            score_inputs[name] > F.lit(boundary)
            for boundary in boundaries.get(name, [])
        ]
        return sum((is_above.cast("int") for is_above in comparisons), F.lit(1))

    return customer_metrics.withColumns(
        {name: compute_score(name) for name in score_inputs}
    )


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    customer_months = (
        with_known_person(filter_delivered(orders, PURCHASED_AT), customers)
        .groupBy(CUSTOMER_UNIQUE_ID, month_start(PURCHASED_AT).alias("month"))
        .agg(F.count("*").alias("n_orders"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
        )
    )
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        customer_months.groupBy("first_month", "month")
        .agg(F.count("*").alias("n_active"), F.sum("n_orders").alias("n_orders"))
        .select(
            month_key("first_month").alias("cohort"),
            F.months_between("month", "first_month").cast("int").alias("months_since"),
            "n_active",
            "n_orders",
        )
        .withColumn("cohort_size", F.first("n_active").over(cohort_window))
        .withColumn("retention", safe_divide("n_active", "cohort_size"))
    )


def seller_new_and_returning_customers(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Split each seller's monthly customer counts and revenue into new and returning.

    A customer is new throughout their first purchase month with that seller.
    """
    customer_months = (
        confirmed_items(with_person(orders, customers), items)
        .groupBy(
            "seller_id", CUSTOMER_UNIQUE_ID, month_start(PURCHASED_AT).alias("month")
        )
        .agg(total("price").alias("amount"))
        .withColumn(
            "first_month",
            F.min("month").over(Window.partitionBy("seller_id", CUSTOMER_UNIQUE_ID)),
        )
    )
    is_known = F.col(CUSTOMER_UNIQUE_ID).isNotNull()
    is_new = is_known & (F.col("month") == F.col("first_month"))
    is_returning = is_known & (F.col("month") > F.col("first_month"))
    return customer_months.groupBy("seller_id", month_key("month").alias("refym")).agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(is_returning).alias("returning_customers"),
        total("amount", is_new).alias("new_amount"),
        total("amount", is_returning).alias("returning_amount"),
        total("amount", ~is_known).alias("unknown_amount"),
    )


def seller_lapsed_customers(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    cutoff: date,
    inactivity_days: int,
) -> DataFrame:
    """Find repeat customers who have not ordered from a seller in more than ``inactivity_days``."""
    delivered_orders = with_known_person(
        filter_delivered(orders).filter(is_on_or_before(PURCHASED_AT, cutoff)),
        customers,
    )
    seller_customers = materialize(
        shipments(
            delivered_orders.select("order_id", CUSTOMER_UNIQUE_ID, PURCHASED_AT), items
        )
        .groupBy("seller_id", CUSTOMER_UNIQUE_ID)
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("amount").alias("amount"),
            F.to_date(F.max(PURCHASED_AT)).alias("last_purchase_date"),
        )
    )
    lapsed = seller_customers.filter(
        (F.col("n_orders") >= 2)
        & (days_between("last_purchase_date", F.lit(cutoff)) > inactivity_days)
    )
    latest_purchases = seller_customers.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.max("last_purchase_date").alias("last_seen")
    )
    return join_aggregated(lapsed, latest_purchases, [CUSTOMER_UNIQUE_ID]).select(
        *seller_customers.columns,
        (F.col("last_seen") > F.col("last_purchase_date")).alias("buys_elsewhere"),
    )


def repurchase_after_late_delivery(
    orders: DataFrame, customers: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Compute repurchase rates within ``horizon_days`` of a first order's late or on-time delivery.

    Only customers whose full horizon has elapsed by ``cutoff`` are included.
    """
    first_order = F.struct(
        PURCHASED_AT,
        "order_id",
        DELIVERED_AT,
        F.when(is_delivered(), is_late_delivery()).alias("was_late"),
    )
    daily_orders = (
        with_known_person(orders.dropna(subset=[PURCHASED_AT]), customers)
        .groupBy(CUSTOMER_UNIQUE_ID, F.to_date(PURCHASED_AT).alias("day"))
        .agg(F.count("*").alias("n_orders"), F.min(first_order).alias("first"))
        .withColumn(
            "first", F.min("first").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
        )
        .select(CUSTOMER_UNIQUE_ID, "day", "n_orders", "first.*")
    )
    has_repeat_order = (F.col("day") > F.to_date(PURCHASED_AT)) | (
        F.col("n_orders") > 1
    )
    days_since_delivery = days_between(DELIVERED_AT, "day")
    return (
        daily_orders.filter(F.col("was_late").isNotNull())
        .filter(days_between(DELIVERED_AT, F.lit(cutoff)) >= horizon_days)
        .groupBy(CUSTOMER_UNIQUE_ID, PURCHASED_AT, "was_late")
        .agg(
            F.min(
                F.when(
                    has_repeat_order & days_since_delivery.between(1, horizon_days),
                    days_since_delivery,
                )
            ).alias("wait")
        )
        .groupBy(month_key(PURCHASED_AT).alias("cohort"), "was_late")
        .agg(
            F.count("*").alias("n_customers"),
            F.count("wait").alias("n_returned"),
            safe_divide(F.count("wait"), F.count("*")).alias("return_rate"),
            F.avg("wait").alias("mean_days_to_return"),
        )
    )
