"""Forecast each customer's order count and spend from their order history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from stallbook.functions.calendar import days_between
from stallbook.functions.money import coalesce_zero, safe_divide, total
from stallbook.models.linear import Features, fit_poisson_regression
from stallbook.operators.orders import with_known_person
from stallbook.sources.scratch import materialize

HORIZON_DAYS = 90

# Number of historical snapshots, 30 days apart, used to train the order rate model.
_N_TRAINING_SNAPSHOTS = 4

# Prior weight, in orders, for shrinking a customer's average order value towards the global mean.
_PRIOR_ORDERS = 3


def forecast_customer_value(
    orders: DataFrame, items: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return each customer's actual and expected orders and spend over the forecast horizon.

    The horizon starts at ``as_of``, and only customers with an earlier order are included. The
    order count model is trained on earlier snapshots whose labels were fully observed by
    ``as_of``. Orders are counted regardless of status.
    """
    order_amounts = items.groupBy("order_id").agg(F.sum("price").alias("amount"))
    purchases = with_known_person(orders.dropna(subset=[PURCHASED_AT]), customers)
    training_dates = [
        as_of - timedelta(days=HORIZON_DAYS + 30 * n)
        for n in range(_N_TRAINING_SNAPSHOTS)
    ]
    days_ago = F.col("days_ago")
    is_past = days_ago > 0
    is_in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)
    snapshots = materialize(
        purchases.join(order_amounts, "order_id", "left")
        .withColumn("as_of", F.explode(F.lit([as_of, *training_dates])))
        .withColumn("days_ago", days_between(PURCHASED_AT, "as_of"))
        .groupBy(CUSTOMER_UNIQUE_ID, "as_of")
        .agg(
            F.count_if(is_past).alias("n_orders"),
            total("amount", is_past).alias("amount"),
            F.count_if(days_ago.between(1, HORIZON_DAYS)).alias("recent_orders"),
            F.min(F.when(is_past, days_ago)).alias("quiet_days"),
            F.max(days_ago).alias("tenure_days"),
            F.count_if(is_in_horizon).alias("actual_orders"),
            total("amount", is_in_horizon).cast("double").alias("actual_amount"),
        )
        .filter(F.col("n_orders") > 0)
    )
    model = fit_poisson_regression(
        snapshots.filter(F.col("as_of") < as_of), _features(), F.col("actual_orders")
    )
    current_snapshot = snapshots.filter(F.col("as_of") == as_of)
    (mean_order_value,) = current_snapshot.agg(
        coalesce_zero(safe_divide(F.sum("amount"), F.sum("n_orders")))
    ).first()
    smoothed_order_value = (F.col("amount") + _PRIOR_ORDERS * mean_order_value) / (
        F.col("n_orders") + _PRIOR_ORDERS
    )
    # Cap the prediction, since exp() can overflow for features far outside the training range.
    expected_orders = F.least(
        F.exp(model.value(_features())), F.col("n_orders") * float(HORIZON_DAYS)
    )
    return current_snapshot.select(
        CUSTOMER_UNIQUE_ID,
        "actual_orders",
        "actual_amount",
        expected_orders.alias("expected_orders"),
        (expected_orders * F.greatest(smoothed_order_value, F.lit(0.0))).alias(
            "expected_amount"
        ),
    )


def _features() -> Features:
    count_cols = ("n_orders", "recent_orders", "quiet_days", "tenure_days")
    return {
        **{name: F.log1p(name) for name in count_cols},
        "has_returned": F.col("n_orders") > 1,
    }
