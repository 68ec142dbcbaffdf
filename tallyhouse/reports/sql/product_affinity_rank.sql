WITH RECURSIVE edges AS (
    SELECT a.product_id, b.product_id AS neighbour,
           count(DISTINCT order_id) / sum(count(DISTINCT order_id)) OVER (PARTITION BY b.product_id) AS pull
    FROM raw_order_items a JOIN raw_order_items b USING (order_id)
    WHERE a.product_id <> b.product_id GROUP BY 1, 2
), scores AS (
    SELECT 0 AS step, product_id, count(*) AS neighbour_count, 1 / count(*) OVER () AS affinity_score
    FROM edges GROUP BY product_id
    UNION ALL
    SELECT step + 1, e.product_id, count(*), 0.15 / count(*) OVER () + 0.85 * sum(affinity_score * pull)
    FROM edges e JOIN scores s ON s.product_id = e.neighbour WHERE step < 20 GROUP BY 1, 2
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 20
