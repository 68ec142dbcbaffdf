WITH usual AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, count(*) AS product_items
    FROM distinct_items WHERE price IS NOT NULL GROUP BY ALL
)
SELECT order_id, order_item_id, product_id, price, median_price, product_items,
       CASE WHEN price > 5 * median_price THEN 'high' WHEN 5 * price < median_price THEN 'low' END AS direction
FROM distinct_items JOIN usual USING (product_id)
WHERE product_items >= 5 AND median_price > 0 AND direction IS NOT NULL
