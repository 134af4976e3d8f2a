"""Constants for commonly used source column names."""

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_DATE = "order_estimated_delivery_date"
ORDER_TIMESTAMPS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_DATE,
)

SHIPPING_LIMIT_DATE = "shipping_limit_date"
CUSTOMER_UNIQUE_ID = "customer_unique_id"
CUSTOMER_ZIP = "customer_zip_code_prefix"
SELLER_ZIP = "seller_zip_code_prefix"
GEOLOCATION_ZIP = "geolocation_zip_code_prefix"
CATEGORY = "product_category_name"
CATEGORY_ENGLISH = "product_category_name_english"
