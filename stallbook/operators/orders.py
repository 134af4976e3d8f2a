"""Base views of orders and order items shared by most reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.columns import (
    SHIPPING_LIMIT_DATE,
    ORDER_TIMESTAMPS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from stallbook.functions.money import safe_divide, total
from stallbook.functions.status import DELIVERED
from stallbook.operators.keyed import BucketSizes, aggregate_groups
from stallbook.session import SKEWED_ORDERS, is_enabled


def filter_delivered(orders: DataFrame, *required_cols: str) -> DataFrame:
    """Return delivered orders with no nulls in ``required_cols``."""
    delivered = orders.filter(F.col("order_status") == DELIVERED)
    return delivered.dropna(subset=list(required_cols)) if required_cols else delivered


def with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each order's unique customer ID, null if unknown."""
    return orders.join(
        customers.select("customer_id", CUSTOMER_UNIQUE_ID), "customer_id", "left"
    )


def with_known_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each order's unique customer ID and drop orders without one."""
    return with_person(orders, customers).filter(F.col(CUSTOMER_UNIQUE_ID).isNotNull())


def confirmed_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join delivered orders that have a purchase timestamp to their items."""
    return filter_delivered(orders, PURCHASED_AT).join(items, "order_id")


def with_items(
    orders: DataFrame, items: DataFrame, keep_itemless: bool = True
) -> DataFrame:
    """Join orders to items. An order without items, if kept, gets one row with null item columns.

    Spark can't split the right side of a left join, so all of an order's items go through one task.
    With ``SKEWED_ORDERS``, items are padded with a placeholder row per itemless order to allow an
    inner join, which Spark can split. This costs a second scan of both tables.
    """
    if not keep_itemless:
        return orders.join(items, "order_id")
    if not is_enabled(orders.sparkSession, SKEWED_ORDERS):
        return orders.join(items, "order_id", "left")
    itemless_ids = orders.select("order_id").subtract(
        items.select("order_id").distinct()
    )
    return orders.join(
        items.unionByName(itemless_ids, allowMissingColumns=True), "order_id"
    )


def order_lines(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per order item with its customer and seller; itemless orders keep one row.

    These rows feed both the ledger and the delivery table. All timestamps except the purchase time
    are truncated to dates, and customers are joined before the item join fans out the rows.
    """
    dated_orders = orders.withColumns(
        {name: F.to_date(name) for name in ORDER_TIMESTAMPS if name != PURCHASED_AT}
    )
    enriched_orders = dated_orders.join(customers, "customer_id", "left")
    lines = with_items(
        enriched_orders,
        items.withColumn(SHIPPING_LIMIT_DATE, F.to_date(SHIPPING_LIMIT_DATE)),
    )
    return lines.join(sellers, "seller_id", "left")


def shipments(
    orders: DataFrame, items: DataFrame, keep_itemless: bool = False
) -> DataFrame:
    """Aggregate ``amount``, ``freight`` and the earliest shipping limit per order and seller.

    All columns of ``orders`` become grouping keys, so pass only those that are needed. Grouping
    after the join reuses its partitioning by order. An itemless order, if kept, has a null seller.
    """
    order_items = with_items(orders, items, keep_itemless)
    return order_items.groupBy(*orders.columns, "seller_id").agg(
        total("price").alias("amount"),
        total("freight_value").alias("freight"),
        F.min(SHIPPING_LIMIT_DATE).alias(SHIPPING_LIMIT_DATE),
    )


def summarise_items(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    means: Sequence[str] = (),
    sizes: BucketSizes | None = None,
) -> DataFrame:
    """Aggregate items by ``keys`` into distinct ``n_orders`` and ``n_customers``, sums and means.

    Sums and means keep their input column's name, ignore nulls and are null if all inputs are null.

    Two distinct counts in one aggregate would make Spark expand every row into three. An order has
    one customer, so pre-aggregating by order leaves only the distinct count of customers. ``df``
    is scanned more than once; see ``aggregate_groups`` for ``sizes``.
    """

    def summarise(items: DataFrame) -> DataFrame:
        order_totals = items.groupBy(*keys, CUSTOMER_UNIQUE_ID, "order_id").agg(
            *(F.sum(name).alias(name) for name in (*sums, *means)),
            *(F.count(name).alias(f"{name}_count") for name in means),
        )
        return order_totals.groupBy(*keys).agg(
            F.count("order_id").alias("n_orders"),
            F.count_distinct(CUSTOMER_UNIQUE_ID).alias("n_customers"),
            *(F.sum(name).alias(name) for name in sums),
            *(
                safe_divide(F.sum(name), F.sum(f"{name}_count")).alias(name)
                for name in means
            ),
        )

    return aggregate_groups(df, keys, summarise, sizes)
