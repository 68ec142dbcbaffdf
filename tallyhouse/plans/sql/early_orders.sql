-- Each order after the feed's first three days.
SELECT DISTINCT ON (order_id) * FROM order_states
WHERE update_id IS NULL OR ingestion_date <= '2018-04-03' ORDER BY update_id DESC NULLS LAST
