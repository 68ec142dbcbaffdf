WITH cells AS (
    SELECT 'orders' AS source_table, * FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', * FROM raw_order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_payments', * FROM raw_order_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_reviews', * FROM raw_order_reviews UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', * FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), source_columns AS (
    SELECT table_name[5:] AS source_table, column_name FROM information_schema.columns
    WHERE table_name IN ('raw_orders', 'raw_order_items', 'raw_order_payments', 'raw_order_reviews', 'raw_customers')
)
SELECT source_table, column_name, count(copies) AS row_count, count(copies) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       ifnull(max(copies), 0) AS top_count, max(length(cell))::INT AS max_length
FROM source_columns
LEFT JOIN (SELECT *, count(cell) OVER (PARTITION BY source_table, column_name, cell) AS copies FROM cells)
USING (source_table, column_name)
GROUP BY ALL
