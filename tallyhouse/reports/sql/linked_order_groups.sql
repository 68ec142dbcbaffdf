WITH RECURSIVE covered AS (
    SELECT DISTINCT order_id, review_id FROM raw_order_reviews WHERE order_id IS NOT NULL
), reach AS (
    SELECT order_id, order_id AS origin FROM covered
    UNION
    SELECT b.order_id, origin
    FROM reach JOIN covered a USING (order_id) JOIN covered b USING (review_id) WHERE origin < b.order_id
), placed AS (
    SELECT order_id, min(origin) AS group_id FROM reach GROUP BY ALL
)
SELECT * FROM placed
JOIN (
    SELECT group_id, count(DISTINCT order_id) AS group_orders, count(DISTINCT review_id) AS group_reviews
    FROM placed JOIN covered USING (order_id) GROUP BY ALL
) USING (group_id)
