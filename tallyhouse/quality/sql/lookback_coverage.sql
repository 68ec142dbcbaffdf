SELECT *, sum(update_count) OVER (ORDER BY delay_days NULLS LAST) / sum(update_count) OVER () AS covered_share
FROM (
    SELECT (ingestion_date::DATE - order_purchase_timestamp::DATE)::INT AS delay_days, count(*) AS update_count
    FROM order_states WHERE update_id IS NOT NULL GROUP BY ALL
)
