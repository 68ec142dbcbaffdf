SELECT *, (total_item_price + total_freight_value)::DECIMAL(20, 2) AS total_order_value
FROM (
    SELECT order_id, count(*) AS item_count,
           list_unique(list(product_id))::BIGINT AS distinct_product_count,
           list_unique(list(seller_id))::BIGINT AS distinct_seller_count,
           sum(price)::DECIMAL(20, 2) AS total_item_price, sum(freight_value)::DECIMAL(20, 2) AS total_freight_value
    FROM distinct_items GROUP BY ALL
)
