"""The delivery fact table, with lead times and distances per item, and its aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.columns import (
    APPROVED_AT,
    DELIVERED_AT,
    CATEGORY,
    CATEGORY_ENGLISH,
    CUSTOMER_ZIP,
    SHIPPED_AT,
    SHIPPING_LIMIT_DATE,
    ORDER_TIMESTAMPS,
    CUSTOMER_UNIQUE_ID,
    ESTIMATED_DELIVERY_DATE,
    PURCHASED_AT,
    SELLER_ZIP,
)
from stallbook.functions.calendar import days_between, month_key
from stallbook.functions.geo import great_circle_km
from stallbook.functions.money import safe_divide
from stallbook.operators.categories import with_translation
from stallbook.operators.geolocation import with_party_locations
from stallbook.operators.keyed import BucketSizes
from stallbook.operators.orders import filter_delivered, order_lines, summarise_items

# Each lead time is the signed number of calendar days from the first date to the second.
LEAD_TIMES = {
    "carrier_dif": (APPROVED_AT, SHIPPED_AT),
    "estimate_dif": (ESTIMATED_DELIVERY_DATE, DELIVERED_AT),
    "reliabl_dif": (SHIPPING_LIMIT_DATE, SHIPPED_AT),
    "dlv_time": (PURCHASED_AT, DELIVERED_AT),
}

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "pur_year",
    "refym",
    *ORDER_TIMESTAMPS,
    SHIPPING_LIMIT_DATE,
    *LEAD_TIMES,
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "seller_city",
    "seller_state",
    SELLER_ZIP,
    CATEGORY,
    CATEGORY_ENGLISH,
    CUSTOMER_UNIQUE_ID,
    CUSTOMER_ZIP,
    "price2",
    "cust_lat",
    "cust_lng",
    "seller_lat",
    "seller_lng",
)

# Grouping keys for ``seller_monthly_delivery``.
DELIVERY_GROUP_KEYS = ("refym", "seller_state", "seller_city", "seller_id")


def delivered_items(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Return one row per delivered order item, with lead times and seller and customer coordinates.

    ``locations`` is unique on zip_prefix, so the lookup joins do not duplicate rows, nor do they
    drop any. An order without items keeps one row.
    """
    return _enrich_deliveries(
        order_lines(filter_delivered(orders), items, sellers, customers), locations
    )


def _enrich_deliveries(line_items: DataFrame, locations: DataFrame) -> DataFrame:
    # Add coordinates and derived columns last, so that no join has to shuffle them.
    return (
        with_party_locations(
            line_items.withColumn(PURCHASED_AT, F.to_date(PURCHASED_AT)), locations
        )
        .withColumns(
            {name: days_between(*date_cols) for name, date_cols in LEAD_TIMES.items()}
        )
        .withColumns(
            {
                "refym": month_key(PURCHASED_AT),
                "price2": F.col("price") + F.col("freight_value"),
            }
        )
        .withColumn("pur_year", F.substring("refym", 1, 4))
    )


def delivery_fact(
    line_items: DataFrame, translations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build the published delivery fact table: ``delivered_items`` with product categories.

    ``line_items`` is the output of ``order_lines`` with categories. Undelivered rows are excluded.
    """
    deliveries = _enrich_deliveries(filter_delivered(line_items), locations)
    return with_translation(deliveries, translations).select(*FACT_COLUMNS)


def seller_to_customer_km() -> Column:
    """Return the great-circle distance: null if unknown, exactly 0 within the same zip prefix."""
    distance_km = great_circle_km("seller_lat", "seller_lng", "cust_lat", "cust_lng")
    return distance_km * (F.col(SELLER_ZIP) != F.col(CUSTOMER_ZIP)).cast("int")


def with_distance(deliveries: DataFrame) -> DataFrame:
    """Add ``dlv_km``, the distance from seller to customer."""
    return deliveries.withColumn("dlv_km", seller_to_customer_km())


def seller_monthly_delivery(
    deliveries: DataFrame, bucket_sizes: BucketSizes | None = None
) -> DataFrame:
    """Compute mean lead times and totals per seller and purchase month. Requires ``dlv_km``.

    Means are computed over item rows. Days per km and per unit of freight are means of per-row
    ratios, excluding rows whose divisor is 0 or null.
    ``bucket_sizes``, if provided, describes ``deliveries`` bucketed by ``DELIVERY_GROUP_KEYS``.
    """
    ratios = {
        "dlv_time_km": safe_divide("dlv_time", "dlv_km"),
        "dlv_time_fv": safe_divide("dlv_time", "freight_value"),
    }
    sum_cols = ["price", "price2", "freight_value"]
    mean_cols = [*LEAD_TIMES, *ratios]
    summary = summarise_items(
        deliveries.withColumns(ratios),
        DELIVERY_GROUP_KEYS,
        sum_cols,
        mean_cols,
        bucket_sizes,
    )
    return summary.select(
        *DELIVERY_GROUP_KEYS,
        *mean_cols,
        F.col("n_customers").alias("cnt_cust"),
        F.col("n_orders").alias("cnt_ord"),
        F.col("price").alias("sum_amt"),
        F.col("price2").alias("sum_amt2"),
        "freight_value",
    )


def delivery_by_distance_band(deliveries: DataFrame, band_km: int) -> DataFrame:
    """Aggregate delivery time and freight by month and distance band. Requires ``dlv_km``."""
    band = (F.floor(F.col("dlv_km") / band_km) * band_km).cast("int")
    has_price_and_freight = F.col("price2").isNotNull()
    return (
        deliveries.filter(F.col("seller_id").isNotNull())
        .groupBy("refym", band.alias("band_km"))
        .agg(
            F.count("*").alias("n_items"),
            F.avg("dlv_km").alias("mean_km"),
            F.avg("dlv_time").alias("mean_days"),
            safe_divide(F.sum("freight_value"), F.count("freight_value")).alias(
                "mean_freight"
            ),
            safe_divide(
                F.sum(F.when(has_price_and_freight, F.col("freight_value"))),
                F.sum(F.when(has_price_and_freight, F.col("price"))),
            ).alias("freight_share"),
        )
    )
