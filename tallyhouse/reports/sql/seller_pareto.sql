SELECT seller_id, sales_value, row_number() OVER w AS sales_rank,
       sum(sales_value) OVER w / sum(sales_value) OVER () AS cumulative_share,
       CASE WHEN sum(sales_value) OVER w - sales_value < 0.80 * sum(sales_value) OVER () THEN 'A'
            WHEN sum(sales_value) OVER w - sales_value < 0.95 * sum(sales_value) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT seller_id, sum(item_total_value)::DECIMAL(20, 2) AS sales_value FROM sold_items GROUP BY ALL)
WHERE seller_id IS NOT NULL AND sales_value > 0
WINDOW w AS (ORDER BY sales_value DESC, seller_id)
