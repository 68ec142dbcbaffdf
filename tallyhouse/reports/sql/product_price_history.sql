WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, seller_id
                                 ORDER BY order_purchase_timestamp, order_id, order_item_id) AS n,
           n - row_number() OVER (PARTITION BY product_id, seller_id, price
                                  ORDER BY order_purchase_timestamp, order_id, order_item_id) AS run
    FROM fct_order_items
    WHERE COLUMNS(['product_id', 'seller_id', 'price', 'order_purchase_timestamp']) IS NOT NULL
)
SELECT product_id, seller_id, row_number() OVER w AS period_no, price, count(*) AS item_count,
       min(order_purchase_timestamp) AS valid_from, lead(valid_from) OVER w AS valid_to
FROM runs GROUP BY product_id, seller_id, price, run
WINDOW w AS (PARTITION BY product_id, seller_id ORDER BY min(n))
