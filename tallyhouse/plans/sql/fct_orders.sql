SELECT order_id, customer_unique_id, customer_state, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_customer_date, order_estimated_delivery_date,
       ifnull(if(order_status NOT IN ('canceled', 'unavailable'), total_order_value, 0), 0)::DECIMAL(20, 2) AS gmv,
       ifnull(item_count, 0) AS item_count,
       ifnull(total_item_price, 0)::DECIMAL(20, 2) AS total_item_price,
       ifnull(total_freight_value, 0)::DECIMAL(20, 2) AS total_freight_value,
       total_payment_value, max_installments, primary_payment_type, review_score,
       if(order_delivered_customer_date IS NULL, NULL,
          (order_delivered_customer_date > order_estimated_delivery_date) IS TRUE) AS is_late_delivery,
       date_sub('day', order_purchase_timestamp, order_delivered_customer_date) AS delivery_days
FROM distinct_orders
LEFT JOIN distinct_customers USING (customer_id)
LEFT JOIN int_order_items_agg USING (order_id)
LEFT JOIN int_order_payments_agg USING (order_id)
LEFT JOIN int_order_reviews_dedup USING (order_id)
