SELECT order_id, order_item_id, seller_id, order_purchase_timestamp, row_number() OVER w AS line_no,
       item_total_value, (sum(ifnull(item_total_value, 0)) OVER w)::DECIMAL(20, 2) AS running_value
FROM sold_items WHERE seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY seller_id ORDER BY order_purchase_timestamp, order_id, order_item_id)
