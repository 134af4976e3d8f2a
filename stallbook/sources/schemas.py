"""Source table schemas, with columns in file order."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_FIELDS = {
    "order_id": _TEXT,
    "customer_id": _TEXT,
    "order_status": _TEXT,
    "order_purchase_timestamp": _TIME,
    "order_approved_at": _TIME,
    "order_delivered_carrier_date": _TIME,
    "order_delivered_customer_date": _TIME,
    "order_estimated_delivery_date": _TIME,
}

# Zip code prefixes are always strings to preserve leading zeros.
SCHEMAS = {
    "shop_orders": _build_schema(**_ORDER_FIELDS),
    "order_items": _build_schema(
        order_id=_TEXT,
        order_item_id=IntegerType(),
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TIME,
        price=_MONEY,
        freight_value=_MONEY,
    ),
    "sellers": _build_schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_TEXT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    "shop_customers": _build_schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_TEXT,
        customer_state=_TEXT,
    ),
    "products": _build_schema(
        product_id=_TEXT, product_category_name=_TEXT, product_weight_g=IntegerType()
    ),
    "category_translation": _build_schema(
        product_category_name=_TEXT, product_category_name_english=_TEXT
    ),
    "geolocation": _build_schema(
        geolocation_zip_code_prefix=_TEXT,
        geolocation_lat=DoubleType(),
        geolocation_lng=DoubleType(),
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    "order_updates": _build_schema(
        update_id=LongType(), **_ORDER_FIELDS, changed_at=_TIME, received_at=_TIME
    ),
    "source_lines": _build_schema(file_path=_TEXT, line_no=LongType(), line_text=_TEXT),
}

ORDER_COLUMNS = tuple(_ORDER_FIELDS)
