WITH r AS (
  SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp FROM order_reviews
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
           ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id ASC) AS rn
  FROM r
)
SELECT order_id, review_id, review_score, review_answer_timestamp FROM ranked WHERE rn = 1
