"""Model freight as a base charge plus a per-kg rate, both of which increase with distance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.columns import PURCHASED_AT
from stallbook.functions.calendar import start_of_day
from stallbook.models.linear import Features, LinearModel, fit_linear_regression
from stallbook.sources.scratch import materialize


def split_freight_items(
    items_with_distance: DataFrame, products: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Split ``join_items_with_distance`` output into training and scoring sets.

    Training items were purchased before ``as_of`` and have a positive freight charge. The scoring
    set contains all items purchased on or after ``as_of``.
    """
    weight_g = F.col("product_weight_g")
    distinct_items = materialize(
        items_with_distance.dropna(subset=[PURCHASED_AT, "order_item_id"])
        .join(products, "product_id", "left")
        .select(
            (F.col(PURCHASED_AT) >= start_of_day(as_of)).alias("is_new"),
            "order_id",
            "order_item_id",
            "product_id",
            F.col("freight_value").cast("double"),
            F.when(weight_g > 0, weight_g / 1000).alias("kg"),
            "km",
        )
        .distinct()
    )
    training_items = distinct_items.filter(
        ~F.col("is_new") & (F.col("freight_value") > 0)
    )
    return training_items, distinct_items.filter("is_new")


def fit_freight_model(training_items: DataFrame) -> LinearModel:
    """Fit a linear regression on historical freight charges."""
    return fit_linear_regression(training_items, _features(), F.col("freight_value"))


def predict_freight(items: DataFrame, model: LinearModel) -> DataFrame:
    """Return the actual and predicted freight charge for each item."""
    expected = F.greatest(model.value(_features()), F.lit(0.0)).alias(
        "expected_freight"
    )
    return items.select("order_id", "order_item_id", "freight_value", expected)


def _features() -> Features:
    """Build weight and distance features, with missing-value indicators and interaction terms."""
    weights = {"kg": F.col("kg"), "kg_unknown": F.col("kg").isNull().cast("int")}
    distances = {"km": F.col("km"), "km_unknown": F.col("km").isNull().cast("int")}
    interactions = {
        f"{w}_by_{d}": weights[w] * distances[d] for w in weights for d in distances
    }
    return {**weights, **distances, **interactions}
