SELECT * FROM fct_orders
WHERE order_status NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp IS NOT NULL
