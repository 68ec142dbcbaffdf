SELECT review_id, order_id, review_score::INT AS review_score,
       nullif(COLUMNS('^review_comment_.*'), '') AS '\0',
       nullif(COLUMNS('^review_(?:creation|answer)_.*'), '')::TIMESTAMP AS '\0'
FROM raw_order_reviews
