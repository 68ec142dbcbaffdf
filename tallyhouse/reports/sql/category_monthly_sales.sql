WITH sales AS (
    SELECT year_month, product_category, count(*) AS item_count,
           ifnull(sum(item_total_value), 0)::DECIMAL(20, 2) AS sales_value
    FROM sold_items WHERE year_month IS NOT NULL GROUP BY ALL
)
SELECT s.*, s.sales_value / nullif(sum(s.sales_value) OVER (PARTITION BY s.year_month), 0) AS month_share,
       (rank() OVER (PARTITION BY s.year_month ORDER BY s.sales_value DESC))::INT AS month_rank,
       (s.sales_value - p.sales_value) / nullif(p.sales_value, 0) AS growth
FROM sales s
LEFT JOIN sales p ON p.product_category IS NOT DISTINCT FROM s.product_category
                 AND p.year_month = strftime((s.year_month || '-01')::DATE - 1, '%Y-%m')
