WITH gc AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM zip_points GROUP BY 1
),
o AS (
  SELECT o.order_id, o.order_purchase_timestamp AS ts, b.*
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp <= TIMESTAMP '2018-02-01 00:00:00'
),
it AS (SELECT order_id, sum(price) AS p, sum(freight_value) AS f, count(*) AS n FROM order_items GROUP BY 1),
rv AS (SELECT r.order_id, r.review_score FROM order_reviews r),
agg AS (
  SELECT o.customer_unique_id, count(*) AS orders, min(ts) AS first_purchase, max(ts) AS last_purchase,
         CAST(coalesce(sum(it.p), 0) AS DOUBLE) AS item_revenue, CAST(coalesce(sum(it.f), 0) AS DOUBLE) AS freight,
         CAST(coalesce(sum(it.n), 0) AS BIGINT) AS items
  FROM o LEFT JOIN it ON it.order_id = o.order_id GROUP BY 1
),
rs AS (SELECT o.customer_unique_id, avg(rv.review_score) AS s FROM o JOIN rv ON rv.order_id = o.order_id GROUP BY 1),
first AS (
  SELECT customer_unique_id, customer_state, customer_city, customer_zip_code_prefix,
         row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS rn FROM o
)
SELECT agg.*, coalesce(rs.s, 5.0) AS mean_review, f.customer_state AS state, f.customer_city AS city,
       f.customer_zip_code_prefix AS zip_code_prefix, gc.lat, gc.lng
FROM agg LEFT JOIN rs USING (customer_unique_id)
JOIN first f ON f.customer_unique_id = agg.customer_unique_id AND f.rn = 1
LEFT JOIN gc ON gc.zip = f.customer_zip_code_prefix
