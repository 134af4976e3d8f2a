"""The purchase ledger: one row per order and item, and the source of all sales metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.columns import (
    CATEGORY,
    CATEGORY_ENGLISH,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from stallbook.functions.calendar import format_time, format_date
from stallbook.functions.money import coalesce_zero
from stallbook.operators.categories import with_translation
from stallbook.period import ReportingPeriod

# Order line columns required to build the ledger.
LINE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    PURCHASED_AT,
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "seller_city",
    "seller_state",
    CATEGORY,
    CUSTOMER_UNIQUE_ID,
)


def purchase_ledger(
    lines: DataFrame, translations: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Build the item-level ledger of historical delivered orders and all open-period orders.

    ``lines`` is ``order_lines`` with the category added, so an order without items keeps one row.
    Null amounts become 0 in the open period and stay null in historical rows. Both sets of rows
    are processed in a single pass.
    """
    amounts = {
        name: F.when(period.is_open(), coalesce_zero(name)).otherwise(F.col(name))
        for name in ("price", "freight_value")
    }
    return (
        with_translation(lines.filter(period.is_reported()), translations)
        .withColumns({**amounts, "day": format_date(PURCHASED_AT, "yyyyMMdd")})
        .select(
            "order_id",
            "customer_id",
            "order_status",
            PURCHASED_AT,
            F.substring("day", 1, 4).alias("pur_year"),
            F.substring("day", 5, 2).alias("pur_month"),
            F.substring("day", 7, 2).alias("pur_day"),
            format_time(PURCHASED_AT).alias("pur_time"),
            F.substring("day", 1, 6).alias("refym"),
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "freight_value",
            "seller_city",
            "seller_state",
            CATEGORY,
            CATEGORY_ENGLISH,
            CUSTOMER_UNIQUE_ID,
            (F.col("price") + F.col("freight_value")).alias("price2"),
        )
    )
