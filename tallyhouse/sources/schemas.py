"""Source table schemas. All values arrive as strings; schemas are explicit and never inferred."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

INGESTION_DATE = "ingestion_date"

# Columns of each source file, preserving the source system's order and spelling.
COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "category_translation": ("product_category_name", "product_category_name_english"),
}

# Tables ingested alongside orders, mapped to their join key in the orders table.
RELATED_KEYS = {
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "customers": "customer_id",
}

DAILY_TABLES = ("orders", *RELATED_KEYS)
STATIC_TABLES = ("products", "sellers", "geolocation")
RAW_TABLES = DAILY_TABLES + STATIC_TABLES
SEED = "category_translation"
FEED_TABLE = "order_updates"


def text_schema(table: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in COLUMNS[table]])


# Order update feed: each row is a full snapshot of an order, and a higher update_id is more recent.
ORDER_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        *text_schema("orders"),
        StructField(INGESTION_DATE, StringType()),
    ]
)

# Manually submitted records, each stored as an unparsed CSV string.
CSV_RECORDS = StructType(
    [
        StructField("record_id", LongType()),
        StructField("source_table", StringType()),
        StructField("record_text", StringType()),
    ]
)
