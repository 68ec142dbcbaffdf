SELECT DISTINCT ON (order_id) order_id, review_id, review_score, review_creation_date
FROM stg_order_reviews
ORDER BY review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST,
         review_id DESC NULLS LAST, review_score DESC NULLS LAST
