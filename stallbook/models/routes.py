"""Compute seller-to-customer distance as a model feature."""

from pyspark.sql import DataFrame

from stallbook.columns import CUSTOMER_ZIP, SELLER_ZIP
from stallbook.operators.delivery import seller_to_customer_km
from stallbook.operators.geolocation import (
    pad_zip_prefix,
    approx_median_centres,
    with_party_locations,
)
from stallbook.operators.orders import with_items


def join_items_with_distance(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
    keep_itemless: bool,
) -> DataFrame:
    """Join orders to items, customers and sellers, and add the shipping distance as ``km``.

    Unlike the published reports, models use cleaned locations: zip prefixes are zero-padded and
    outlier coordinates are ignored.
    """
    joined = (
        with_items(orders.join(customers, "customer_id", "left"), items, keep_itemless)
        .join(sellers, "seller_id", "left")
        .withColumns(
            {zip_col: pad_zip_prefix(zip_col) for zip_col in (CUSTOMER_ZIP, SELLER_ZIP)}
        )
    )
    geocoded = with_party_locations(joined, approx_median_centres(geolocation))
    return geocoded.withColumn("km", seller_to_customer_km())
