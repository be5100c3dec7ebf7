WITH comments AS (
  SELECT DISTINCT ON (review_id, order_id) review_id, order_id, review_score <= 2 AS low, nfc_normalize(lower(review_comment_message)) AS comment
  FROM order_reviews WHERE review_comment_message IS NOT NULL
),
words AS (SELECT low, unnest(list_distinct(regexp_extract_all(comment, '\p{L}[\p{L}\p{M}]*'))) AS word FROM comments),
counts AS (SELECT word, count(*) FILTER (low) AS low_comments, count(*) FILTER (NOT low) AS other_comments FROM words GROUP BY word),
n AS (SELECT count(*) FILTER (low) AS low, count(*) FILTER (NOT low) AS other FROM comments)
SELECT word, low_comments, other_comments,
       ((low_comments + 0.5) / (low - low_comments + 0.5)) / ((other_comments + 0.5) / (other - other_comments + 0.5)) AS odds_ratio
FROM counts, n
