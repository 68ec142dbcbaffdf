SELECT order_id, h.customer_unique_id, valid_from, h.customer_zip_code_prefix, h.customer_city, h.customer_state,
       valid_to IS NULL AS is_current,
       [h.customer_zip_code_prefix, h.customer_city, h.customer_state] IS DISTINCT FROM
           [p.customer_zip_code_prefix, p.customer_city, p.customer_state] AS address_differs
FROM dated_purchases p
JOIN customer_history_rebuild h
  ON h.customer_unique_id = p.customer_unique_id
 AND valid_from <= order_purchase_timestamp::DATE + 1
 AND ifnull(valid_to, 'infinity') > order_purchase_timestamp::DATE + 1
