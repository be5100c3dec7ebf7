SELECT order_id, avg(review_score) AS mean_score, count(*) AS reviews,
       bool_or(review_comment_message IS NOT NULL) AS has_comment
FROM order_reviews GROUP BY order_id
