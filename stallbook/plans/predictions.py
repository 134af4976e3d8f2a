"""Jobs that train on order history before ``as_of`` (yyyyMMdd) and predict later outcomes.

When the sources already contain the actual outcomes, they are returned alongside the predictions,
so every run doubles as a backtest of the model.
"""

from pyspark.sql import DataFrame, SparkSession

from stallbook.models import (
    customer_value,
    freight,
    recommendations,
    segments,
    seller_activity,
)
from stallbook.models.delivery_time import DeliveryModel, split_shipments
from stallbook.models.linear import LinearModel
from stallbook.models.routes import join_items_with_distance
from stallbook.period import parse_day
from stallbook.sources.catalog import Sources
from stallbook.sources.outputs import Outputs
from stallbook.sources.stored import StoredTable
from stallbook.sources.versions import Versions

DEFAULT_AS_OF = "20180501"


def _load_items_with_distance(
    sources: Sources, keep_itemless: bool = True
) -> DataFrame:
    dimensions = (sources.sellers, sources.customers)
    return join_items_with_distance(
        sources.orders, sources.items, *dimensions, sources.points, keep_itemless
    )


def _predict_deliveries(
    train_df: DataFrame, scoring_df: DataFrame, table: StoredTable
) -> DataFrame:
    DeliveryModel.fit(train_df).save(table)
    return DeliveryModel.load(table).predict(scoring_df)


def late_delivery_risk(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and save the lateness model, and predict each new order's probability of being late.

    Training uses only labelled orders, which are known to have been late or on time.
    """
    as_of_date = parse_day(as_of)
    train_df, scoring_df = split_shipments(
        _load_items_with_distance(Sources(spark, source_dir)), as_of_date
    )
    table = Outputs(spark, output_dir).table("models/lateness")
    predictions = _predict_deliveries(
        train_df.dropna(subset=["was_late"]), scoring_df, table
    )
    return predictions.select("order_id", "was_late", "risk")


def delivery_days_estimate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Train and save the delivery model; predict expected and safe-to-promise days per new order."""
    as_of_date = parse_day(as_of)
    train_df, scoring_df = split_shipments(
        _load_items_with_distance(Sources(spark, source_dir)), as_of_date
    )
    table = Outputs(spark, output_dir).table("models/delivery")
    predictions = _predict_deliveries(train_df, scoring_df, table)
    return predictions.select(
        "order_id", "actual_days", "expected_days", "promise_days"
    )


def freight_estimate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Train a freight model on weight and distance, save it, and predict each new item's freight."""
    as_of_date = parse_day(as_of)
    sources = Sources(spark, source_dir)
    items_with_distance = _load_items_with_distance(sources, keep_itemless=False)
    train_df, scoring_df = freight.split_freight_items(
        items_with_distance, sources.products, as_of_date
    )
    model_versions = Versions(spark, Outputs(spark, output_dir).path("models/freight"))
    model_versions.publish(
        model_versions.next_name(), tariff=freight.fit_freight_model(train_df)
    )
    return freight.predict_freight(
        scoring_df, LinearModel(*model_versions.require_current()["tariff"])
    )


def seller_churn_risk(
    spark: SparkSession, source_dir: str, *, as_of: str = "20180601"
) -> DataFrame:
    """Predict each active seller's probability of having no sales in the next 90 days."""
    as_of_date = parse_day(as_of)
    sources = Sources(spark, source_dir)
    return seller_activity.seller_churn_risk(sources.orders, sources.items, as_of_date)


def customer_value_forecast(
    spark: SparkSession, source_dir: str, *, as_of: str = "20180601"
) -> DataFrame:
    """Forecast each customer's order count and spend over the next 90 days."""
    as_of_date = parse_day(as_of)
    sources = Sources(spark, source_dir)
    return customer_value.forecast_customer_value(
        sources.orders, sources.items, sources.customers, as_of_date
    )


def seller_order_forecast(
    spark: SparkSession, source_dir: str, *, as_of: str = "20180806"
) -> DataFrame:
    """Forecast each active seller's orders for each of the next four weeks."""
    as_of_date = parse_day(as_of)
    sources = Sources(spark, source_dir)
    return seller_activity.seller_order_forecast(
        sources.orders, sources.items, as_of_date
    )


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: str = DEFAULT_AS_OF,
    places: int = 10,
) -> DataFrame:
    """Recommend the top ``places`` products that each customer hasn't purchased yet."""
    as_of_date = parse_day(as_of)
    sources = Sources(spark, source_dir)
    return recommendations.product_recommendations(
        sources.orders, sources.items, sources.customers, as_of_date, places
    )


def seller_segments(
    spark: SparkSession, source_dir: str, *, n_segments: int = 5
) -> DataFrame:
    """Cluster sellers by size, order value and delivery quality, for account management."""
    sources = Sources(spark, source_dir)
    return segments.seller_segments(sources.orders, sources.items, n_segments)
