"""SQL view definitions for the models that are not stored, since a catalog can only persist views as SQL text.

Inputs are written as ``$name`` placeholders. The tests compare each view with its model's DataFrame plan.
"""

from __future__ import annotations

from tallyhouse.plans.staging import (
    PRODUCT_SIZES,
    staging_expression,
    staging_expressions,
)

_ENGLISH = "product_category_name_english"

VIEWS = {
    **{
        f"stg_{table}": f"SELECT {', '.join(staging_expressions(table))} FROM $raw_{table}"
        for table in (
            "orders",
            "order_items",
            "order_payments",
            "order_reviews",
            "customers",
            "sellers",
        )
    },
    "stg_products": f"""
        SELECT product_id, product_category_name, coalesce({_ENGLISH}, product_category_name) AS {_ENGLISH},
               {", ".join(staging_expression("products", size) for size in PRODUCT_SIZES)}
        FROM $raw_products LEFT JOIN $category_translation USING (product_category_name)""",
    "int_order_items_agg": """
        SELECT order_id, item_count, distinct_product_count, distinct_seller_count, total_item_price,
               total_freight_value, CAST(total_item_price + total_freight_value AS decimal(20, 2)) AS total_order_value
        FROM (
            SELECT order_id, count(*) AS item_count, sum(price) AS total_item_price,
                   sum(freight_value) AS total_freight_value
            FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM $stg_order_items)
            GROUP BY order_id
        ) LEFT JOIN (
            SELECT order_id, count(DISTINCT product_id) AS distinct_product_count,
                   count(DISTINCT seller_id) AS distinct_seller_count
            FROM $stg_order_items GROUP BY order_id
        ) USING (order_id)""",
    "int_order_payments_agg": """
        SELECT order_id, sum(payment_value) AS total_payment_value, max(payment_installments) AS max_installments,
               count(*) AS payment_count,
               max(if(payment_value IS NULL, NULL, struct(payment_value, payment_type))).payment_type
                   AS primary_payment_type
        FROM $stg_order_payments GROUP BY order_id""",
    "int_order_reviews_dedup": """
        SELECT order_id, latest.review_id, latest.review_score, latest.review_creation_date
        FROM (
            SELECT order_id,
                   max(struct(review_creation_date, review_answer_timestamp, review_id, review_score)) AS latest
            FROM $stg_order_reviews GROUP BY order_id
        )""",
}
