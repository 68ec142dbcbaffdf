SELECT product_category,
       (row_number() OVER (PARTITION BY product_category ORDER BY sales_value DESC, product_id))::INT AS sales_rank,
       * EXCLUDE (product_category)
FROM (
    SELECT product_category, product_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
           ifnull(sum(item_total_value), 0)::DECIMAL(20, 2) AS sales_value
    FROM sold_items WHERE product_id IS NOT NULL GROUP BY ALL
)
QUALIFY sales_rank <= 10
