"""Predict seller churn and forecast order volume from order history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.columns import PURCHASED_AT
from stallbook.functions.calendar import days_between, is_in_date_range
from stallbook.functions.money import total
from stallbook.models.linear import Features, fit_logistic_regression
from stallbook.operators.orders import shipments
from stallbook.period import ONE_DAY
from stallbook.sources.scratch import materialize

# A seller is active with an order in the last CHURN_DAYS, and churns with none in the next.
CHURN_DAYS = 90

# Number of historical snapshots, 30 days apart, used to train the churn model.
_N_TRAINING_SNAPSHOTS = 8

FORECAST_WEEKS = 4
HISTORY_WEEKS = 12

# Forecast hyperparameter grid: the weekly decay factor, and the weight used to shrink the
# forecast from the mean towards the median.
_DECAYS = (1.0, 0.9, 0.8, 0.7)
_MEDIAN_WEIGHTS = (0.0, 0.1, 0.2, 0.3)

# Shrinkage reduces per-seller error but underestimates the total, so cap the relative shortfall.
_MAX_UNDERFORECAST = 0.1


def daily_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count orders of any status per seller and purchase date."""
    order_dates = orders.dropna(subset=[PURCHASED_AT]).select(
        "order_id", F.to_date(PURCHASED_AT).alias("day")
    )
    return (
        shipments(order_dates, items)
        .groupBy("seller_id", "day")
        .agg(F.count("*").alias("n_orders"))
    )


def seller_churn_risk(orders: DataFrame, items: DataFrame, as_of: date) -> DataFrame:
    """Return the churn probability and actual outcome for each seller active on ``as_of``.

    The model is trained on earlier snapshots whose labels were fully observed by ``as_of``.
    """
    training_dates = [
        as_of - timedelta(days=CHURN_DAYS + 30 * n)
        for n in range(_N_TRAINING_SNAPSHOTS)
    ]
    days_ago = F.col("days_ago")
    is_history = F.col("days_ago") > 0
    snapshots = materialize(
        daily_orders(orders, items)
        .withColumn("as_of", F.explode(F.lit([as_of, *training_dates])))
        .withColumn("days_ago", days_between("day", "as_of"))
        .groupBy("seller_id", "as_of")
        .agg(
            total("n_orders", days_ago.between(1, CHURN_DAYS)).alias("recent_orders"),
            total("n_orders", days_ago.between(1, 30)).alias("last_month_orders"),
            total("n_orders", is_history).alias("all_orders"),
            F.min(F.when(is_history, days_ago)).alias("quiet_days"),
            F.max(days_ago).alias("tenure_days"),
            (~F.bool_or(days_ago.between(1 - CHURN_DAYS, 0))).alias("churned"),
        )
        .filter(F.col("recent_orders") > 0)
    )
    model = fit_logistic_regression(
        snapshots.filter(F.col("as_of") < as_of), _churn_features(), F.col("churned")
    )
    return snapshots.filter(F.col("as_of") == as_of).select(
        "seller_id",
        "recent_orders",
        "churned",
        model.probability(_churn_features()).alias("risk"),
    )


def _churn_features() -> Features:
    count_cols = (
        "recent_orders",
        "last_month_orders",
        "all_orders",
        "quiet_days",
        "tenure_days",
    )
    orders_missed = (
        F.col("all_orders") / (F.col("tenure_days") + 30) * F.col("quiet_days")
    )
    return {
        **{name: F.log1p(name) for name in count_cols},
        "orders_missed": F.log1p(orders_missed),
    }


def seller_order_forecast(
    orders: DataFrame, items: DataFrame, start_date: date
) -> DataFrame:
    """Return weekly forecast and actual orders per recently active seller from ``start_date``.

    The forecast is an exponentially smoothed weekly rate. Its hyperparameters are selected by
    backtesting on the weeks immediately before ``start_date``.
    """
    weeks = range(-HISTORY_WEEKS - FORECAST_WEEKS, FORECAST_WEEKS)
    in_range = is_in_date_range(
        PURCHASED_AT,
        start_date + timedelta(weeks=weeks.start),
        start_date + timedelta(weeks=weeks.stop) - ONE_DAY,
    )
    weekly_orders = materialize(
        daily_orders(orders.filter(in_range), items)
        .withColumn("week", F.floor(days_between(F.lit(start_date), "day") / 7))
        .groupBy("seller_id")
        .pivot("week", list(weeks))
        .sum("n_orders")
        .fillna(0)
    )
    decay, median_weight = _tune_forecast_params(weekly_orders)
    horizon = [
        F.struct(
            F.lit(start_date + timedelta(weeks=week)).alias("week_start"),
            F.col(str(week)).alias("actual_orders"),
        )
        for week in range(FORECAST_WEEKS)
    ]
    rates = weekly_orders.withColumn("rate", _smoothed_rate(0, decay)).filter(
        F.col("rate") > 0
    )
    forecast = _shrink_to_median(F.col("rate"), F.lit(median_weight)).alias(
        "forecast_orders"
    )
    return rates.select("seller_id", F.inline(F.array(*horizon)), forecast)


def _smoothed_rate(before_week: int, decay: float) -> Column:
    weights = {before_week - 1 - lag: decay**lag for lag in range(HISTORY_WEEKS)}
    weighted_sum = sum(F.col(str(week)) * weight for week, weight in weights.items())
    return weighted_sum / sum(weights.values())


def _shrink_to_median(rate: Column, median_weight: Column) -> Column:
    """Shrink a Poisson mean towards its median, approximated as floor(mean + 1/3)."""
    return rate + median_weight * (F.floor(rate + 1 / 3) - rate)


def _tune_forecast_params(weekly_orders: DataFrame) -> tuple[float, float]:
    """Grid search for the decay and median weight with the lowest absolute backtest error."""
    rates = [
        F.struct(
            F.lit(decay).alias("decay"),
            _smoothed_rate(-FORECAST_WEEKS, decay).alias("rate"),
        )
        for decay in _DECAYS
    ]
    forecast = _shrink_to_median(F.col("rate"), F.col("lean"))
    error = sum(
        F.abs(forecast - F.col(str(week))) for week in range(-FORECAST_WEEKS, 0)
    )
    best = (
        weekly_orders.select("*", F.inline(F.array(*rates)))
        .withColumn("lean", F.explode(F.lit(list(_MEDIAN_WEIGHTS))))
        .groupBy("decay", "lean")
        .agg(
            F.round(F.sum(error), 6).alias("error"),
            (F.sum(forecast) >= F.sum("rate") * (1 - _MAX_UNDERFORECAST)).alias(
                "keeps_total"
            ),
        )
        .filter("keeps_total")
        .orderBy("error", "decay", "lean")
        .first()
    )
    return (best.decay, best.lean) if best else (_DECAYS[0], _MEDIAN_WEIGHTS[0])
