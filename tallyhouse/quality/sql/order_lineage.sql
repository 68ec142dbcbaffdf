WITH staged AS (
    SELECT order_id, 'order' AS kind, NULL AS price FROM stg_orders
    UNION ALL SELECT order_id, 'item', price FROM stg_order_items
    UNION ALL SELECT order_id, 'payment', NULL FROM stg_order_payments
    UNION ALL SELECT order_id, 'review', NULL FROM stg_order_reviews
), counted AS (
    SELECT order_id, count(*) FILTER (kind = 'order') AS staged_orders, count(*) FILTER (kind = 'item') AS staged_items,
           count(*) FILTER (kind = 'payment') AS staged_payments, count(*) FILTER (kind = 'review') AS staged_reviews,
           sum(price)::DECIMAL(20, 2) AS staged_item_price
    FROM staged WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT counted.*, items.item_count, items.total_item_price, payments.total_payment_value, review_id, gmv
FROM counted
LEFT JOIN int_order_items_agg items USING (order_id)
LEFT JOIN int_order_payments_agg payments USING (order_id)
LEFT JOIN int_order_reviews_dedup USING (order_id)
LEFT JOIN fct_orders USING (order_id)
