SELECT *, failures = 0 AS passed
FROM (VALUES
    ('fct_orders', 'order_id', 'unique',
        (SELECT count(order_id) FROM (SELECT order_id FROM fct_orders GROUP BY 1 HAVING count(*) > 1))),
    ('fct_orders', 'order_id', 'not_null',
        (SELECT count(*) - count(order_id) FROM fct_orders)),
    ('fct_orders', 'customer_unique_id', 'not_null',
        (SELECT count(*) - count(customer_unique_id) FROM fct_orders)),
    ('fct_orders', 'order_status', 'not_null',
        (SELECT count(*) - count(order_status) FROM fct_orders)),
    ('fct_orders', 'gmv', 'accepted_range',
        (SELECT count(*) FROM fct_orders WHERE gmv < 0)),
    ('fct_order_items', 'order_id,order_item_id', 'unique_combination',
        (SELECT count(*) FROM (SELECT 1 FROM fct_order_items GROUP BY order_id, order_item_id HAVING count(*) > 1))),
    ('fct_order_items', 'product_id', 'relationships',
        (SELECT ifnull(sum(row_count), 0)::BIGINT FROM dq_relationships WHERE column_name = 'product_id')),
    ('fct_order_items', 'seller_id', 'relationships',
        (SELECT ifnull(sum(row_count), 0)::BIGINT FROM dq_relationships WHERE column_name = 'seller_id')),
    ('dim_customers', 'customer_unique_id', 'unique',
        (SELECT count(customer_unique_id)
         FROM (SELECT customer_unique_id FROM dim_customers GROUP BY 1 HAVING count(*) > 1))),
    ('dim_customers', 'customer_unique_id', 'not_null',
        (SELECT count(*) - count(customer_unique_id) FROM dim_customers)),
    ('dim_products', 'product_id', 'unique',
        (SELECT count(product_id) FROM (SELECT product_id FROM dim_products GROUP BY 1 HAVING count(*) > 1))),
    ('dim_products', 'product_id', 'not_null',
        (SELECT count(*) - count(product_id) FROM dim_products)),
    ('dim_sellers', 'seller_id', 'unique',
        (SELECT count(seller_id) FROM (SELECT seller_id FROM dim_sellers GROUP BY 1 HAVING count(*) > 1))),
    ('dim_sellers', 'seller_id', 'not_null',
        (SELECT count(*) - count(seller_id) FROM dim_sellers)),
    ('dim_dates', 'date_day', 'unique',
        (SELECT count(date_day) FROM (SELECT date_day FROM dim_dates GROUP BY 1 HAVING count(*) > 1))),
    ('dim_dates', 'date_day', 'not_null',
        (SELECT count(*) - count(date_day) FROM dim_dates)),
    ('mart_monthly_gmv', 'year_month', 'unique',
        (SELECT count(year_month) FROM (SELECT year_month FROM mart_monthly_gmv GROUP BY 1 HAVING count(*) > 1))),
    ('mart_monthly_gmv', 'year_month', 'not_null',
        (SELECT count(*) - count(year_month) FROM mart_monthly_gmv))
) AS checks(model_name, column_name, check_name, failures)
