SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_orders', 'order_id', 'unique',
        (SELECT count(order_id) FROM (SELECT order_id FROM stg_orders GROUP BY 1 HAVING count(*) > 1))),
    ('stg_orders', 'order_id', 'not_null',
        (SELECT count(*) - count(order_id) FROM stg_orders)),
    ('stg_orders', 'customer_id', 'not_null',
        (SELECT count(*) - count(customer_id) FROM stg_orders)),
    ('stg_orders', 'customer_id', 'relationships',
        (SELECT ifnull(sum(row_count), 0)::BIGINT FROM dq_relationships WHERE column_name = 'customer_id')),
    ('stg_orders', 'order_status', 'accepted_values',
        (SELECT count(*) FROM dq_accepted_values WHERE column_name = 'order_status')),
    ('stg_order_items', 'order_id,order_item_id', 'unique_combination',
        (SELECT count(*) FROM (SELECT 1 FROM stg_order_items GROUP BY order_id, order_item_id HAVING count(*) > 1))),
    ('stg_order_items', 'order_id', 'not_null',
        (SELECT count(*) - count(order_id) FROM stg_order_items)),
    ('stg_order_items', 'order_id', 'relationships',
        (SELECT ifnull(sum(row_count), 0)::BIGINT FROM dq_relationships WHERE column_name = 'order_id')),
    ('stg_order_items', 'price', 'accepted_range',
        (SELECT count(*) FROM stg_order_items WHERE price < 0)),
    ('stg_order_payments', 'order_id', 'not_null',
        (SELECT count(*) - count(order_id) FROM stg_order_payments)),
    ('stg_order_payments', 'payment_type', 'accepted_values',
        (SELECT count(*) FROM dq_accepted_values WHERE column_name = 'payment_type')),
    ('stg_order_reviews', 'review_score', 'accepted_values',
        (SELECT count(*) FROM dq_accepted_values WHERE column_name = 'review_score')),
    ('stg_customers', 'customer_id', 'unique',
        (SELECT count(customer_id) FROM (SELECT customer_id FROM stg_customers GROUP BY 1 HAVING count(*) > 1))),
    ('stg_customers', 'customer_id', 'not_null',
        (SELECT count(*) - count(customer_id) FROM stg_customers)),
    ('stg_customers', 'customer_unique_id', 'not_null',
        (SELECT count(*) - count(customer_unique_id) FROM stg_customers)),
    ('stg_products', 'product_id', 'unique',
        (SELECT count(product_id) FROM (SELECT product_id FROM stg_products GROUP BY 1 HAVING count(*) > 1))),
    ('stg_products', 'product_id', 'not_null',
        (SELECT count(*) - count(product_id) FROM stg_products)),
    ('stg_sellers', 'seller_id', 'unique',
        (SELECT count(seller_id) FROM (SELECT seller_id FROM stg_sellers GROUP BY 1 HAVING count(*) > 1))),
    ('stg_sellers', 'seller_id', 'not_null',
        (SELECT count(*) - count(seller_id) FROM stg_sellers))
) AS checks(model_name, column_name, check_name, failures)
