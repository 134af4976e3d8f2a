"""Predict an order's delivery time and late-delivery risk at purchase time.

Delivery days are a linear function of distance, destination state baselines and the average
handling time of the order's sellers. Late-delivery probability is modelled from predicted and
promised days. To avoid leakage, features exclude anything that happens after the purchase.
"""

from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.columns import (
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
)
from stallbook.functions.calendar import days_between, start_of_day
from stallbook.functions.money import coalesce_zero
from stallbook.functions.names import STATE_NAMES, map_codes
from stallbook.functions.status import is_late_delivery, delivery_days, is_delivered
from stallbook.models.linear import (
    Features,
    LinearModel,
    fit_logistic_regression,
    fit_linear_regression,
)
from stallbook.sources.scratch import materialize
from stallbook.sources.stored import StoredTable

# Target fraction of orders delivered within their promise_days.
TARGET_ON_TIME_RATE = 0.9

# Weight of the prior, in orders, when smoothing a seller's handling time towards the global mean.
_PRIOR_ORDERS = 3

_ALL_STATES_KEY = ""


def split_shipments(
    items_with_distance: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Split shipments into those delivered before ``as_of`` and those purchased on or after it.

    Expects ``join_items_with_distance`` output. ``was_late`` is null without a delivery estimate.
    """
    is_new = F.col(PURCHASED_AT) >= start_of_day(as_of)
    is_history = ~is_new & is_delivered() & (F.col(DELIVERED_AT) < start_of_day(as_of))
    has_valid_timeline = F.col(SHIPPED_AT).between(
        F.col(PURCHASED_AT), F.col(DELIVERED_AT)
    )
    shipments = items_with_distance.filter(is_new | is_history).select(
        is_new.alias("is_new"),
        "order_id",
        "seller_id",
        "customer_state",
        "km",
        days_between(PURCHASED_AT, ESTIMATED_DELIVERY_DATE).alias("promised_days"),
        F.when(
            is_history & has_valid_timeline, days_between(PURCHASED_AT, SHIPPED_AT)
        ).alias("handling"),
        F.when(is_delivered(), delivery_days()).alias("actual_days"),
        F.when(is_delivered(), is_late_delivery()).alias("was_late"),
    )
    shipments = materialize(shipments.distinct())
    return shipments.filter(~F.col("is_new")), shipments.filter("is_new")


class ShipmentBaseline(NamedTuple):
    """Mean delivery days, distance and handling days for a group of historical shipments."""

    days: float
    km: float
    handling: float


def compute_destination_baselines(history: DataFrame) -> dict[str, ShipmentBaseline]:
    """Return a baseline per known state, plus the global baseline under ``_ALL_STATES_KEY``."""
    state = F.col("customer_state")
    codes = F.array_compact(
        F.array(F.when(state.isin(*STATE_NAMES), state), F.lit(_ALL_STATES_KEY))
    )
    means = (
        history.withColumn("code", F.explode(codes))
        .groupBy("code")
        .agg(
            *(coalesce_zero(F.avg(name)) for name in ("actual_days", "km", "handling"))
        )
    )
    baselines = {code: ShipmentBaseline(*values) for code, *values in means.collect()}
    return baselines or {_ALL_STATES_KEY: ShipmentBaseline(0.0, 0.0, 0.0)}


@dataclass(frozen=True)
class DeliveryModel:
    """Seller statistics, destination baselines and fitted parameters for delivery predictions."""

    sellers: DataFrame
    destinations: dict[str, ShipmentBaseline]
    days: LinearModel = LinearModel(0.0, {})
    lateness: LinearModel = LinearModel(0.0, {})
    median_factor: float = 1.0
    promise_factor: float = 1.0

    @classmethod
    def fit(cls, history: DataFrame) -> "DeliveryModel":
        """Fit the model on the historical shipments returned by ``split_shipments``."""
        seller_stats = materialize(
            history.filter(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(
                F.sum("handling").alias("handling_sum"),
                F.count("handling").alias("n_handled"),
            )
        )
        model = cls(seller_stats, compute_destination_baselines(history))
        orders = materialize(model._orders(history).drop("order_id"))
        model = replace(
            model,
            days=fit_linear_regression(orders, _day_features(), F.col("actual_days")),
        )
        orders = model._with_mean_days(orders)
        # Delays grow with delivery time, so both quantiles are multipliers of the mean. Rounding
        # lowers cardinality, which makes exact quantiles cheap and the fit deterministic.
        factor = F.round(F.col("actual_days") / F.col("mean_days"), 2)
        (quantiles,) = orders.agg(
            F.percentile(factor, [0.5, TARGET_ON_TIME_RATE])
        ).first()
        median_factor, promise_factor = quantiles or (1.0, 1.0)
        labelled = orders.filter(F.col("was_late").isNotNull())
        return replace(
            model,
            lateness=fit_logistic_regression(
                labelled, model._lateness_features(), F.col("was_late")
            ),
            median_factor=max(median_factor, 0.0),
            promise_factor=max(promise_factor, 0.0),
        )

    @classmethod
    def load(cls, table: StoredTable) -> "DeliveryModel":
        """Load a model written by ``save``."""
        parameters = table.note()
        linear_models = {
            name: LinearModel(*parameters[name]) for name in ("days", "lateness")
        }
        destinations = {
            code: ShipmentBaseline(*means)
            for code, means in parameters["destinations"].items()
        }
        return cls(
            table.read(),
            **{**parameters, **linear_models, "destinations": destinations},
        )

    def save(self, table: StoredTable) -> None:
        """Write the seller statistics to ``table``, with the model parameters as metadata."""
        parameters = {
            name: value for name, value in vars(self).items() if name != "sellers"
        }
        table.write(self.sellers, parameters)

    def predict(self, shipments: DataFrame) -> DataFrame:
        """Predict expected_days, promise_days and late-delivery risk for each order."""
        return self._with_mean_days(self._orders(shipments)).withColumns(
            {
                "expected_days": F.col("mean_days") * self.median_factor,
                "promise_days": F.col("mean_days") * self.promise_factor,
                "risk": self.lateness.probability(self._lateness_features()),
            }
        )

    def _orders(self, shipments: DataFrame) -> DataFrame:
        # Leave-one-out: exclude a training order from its own seller's statistics.
        loo_sum = coalesce_zero("handling_sum") - coalesce_zero("handling")
        loo_count = coalesce_zero("n_handled") - F.col("handling").isNotNull().cast(
            "int"
        )
        global_mean = self.destinations[_ALL_STATES_KEY].handling
        handling = (loo_sum + _PRIOR_ORDERS * global_mean) / (loo_count + _PRIOR_ORDERS)
        handling = F.when(F.col("seller_id").isNull(), global_mean).otherwise(handling)
        return (
            shipments.join(self.sellers, "seller_id", "left")
            .groupBy(
                "order_id", "customer_state", "promised_days", "actual_days", "was_late"
            )
            .agg(F.avg("km").alias("km"), F.avg(handling).alias("usual_handling"))
            .withColumns(
                {f"usual_{name}": self._at_destination(name) for name in ("days", "km")}
            )
        )

    def _at_destination(self, metric: str) -> Column:
        means = {
            code: getattr(baseline, metric)
            for code, baseline in self.destinations.items()
        }
        return F.coalesce(
            map_codes(means, "customer_state"), F.lit(means[_ALL_STATES_KEY])
        )

    def _with_mean_days(self, orders: DataFrame) -> DataFrame:
        mean_days = F.greatest(self.days.value(_day_features()), F.lit(1.0))
        return orders.withColumn("mean_days", mean_days)

    def _lateness_features(self) -> dict[str, Column]:
        promised_days = F.coalesce(
            "promised_days", F.col("mean_days") * self.promise_factor
        )
        return {
            "log_mean_days": F.log("mean_days"),
            "log_promised_days": F.log1p(F.greatest(promised_days, F.lit(0))),
        }


def _day_features() -> Features:
    features = {
        name: F.col(name) for name in ("km", "usual_handling", "usual_days", "usual_km")
    }
    return {**features, "km_unknown": F.col("km").isNull()}
