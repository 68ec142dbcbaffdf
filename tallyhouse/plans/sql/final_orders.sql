-- Each order once the whole feed has arrived.
SELECT DISTINCT ON (order_id) * FROM order_states ORDER BY update_id DESC NULLS LAST
