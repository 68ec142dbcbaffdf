WITH reviews AS (
    SELECT DISTINCT review_id, review_score::INT AS score, review_comment_title, review_comment_message
    FROM raw_order_reviews WHERE score BETWEEN 1 AND 5
), used AS (
    SELECT score <= 2 AS is_poor, list_distinct(flatten([
        regexp_extract_all(nfc_normalize(lower(cell)), '\p{L}[\p{L}\p{M}]*')
        FOR cell IN [review_comment_title, review_comment_message] IF cell NOT IN ('NA', 'N/A', 'null')
    ])) AS words
    FROM reviews WHERE len(words) > 0
)
SELECT word, count(*) AS review_count, count(*) FILTER (is_poor) AS poor_reviews,
       poor_reviews / review_count / (SELECT nullif(avg(is_poor::INT), 0) FROM used) AS lift
FROM (SELECT is_poor, unnest(words) AS word FROM used)
GROUP BY word
