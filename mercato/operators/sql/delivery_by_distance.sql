WITH gc AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM zip_points GROUP BY 1
), dist AS (
  SELECT i.order_id,
         avg(2 * 6371.0 * asin(sqrt(pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(c.lng)) / 2), 2)))) AS km
  FROM order_items i
  LEFT JOIN sellers sl ON sl.seller_id = i.seller_id
  LEFT JOIN gc s ON s.zip = sl.seller_zip_code_prefix
  LEFT JOIN shop_orders o ON o.order_id = i.order_id
  LEFT JOIN buyers b ON b.customer_id = o.customer_id
  LEFT JOIN gc c ON c.zip = b.customer_zip_code_prefix
  GROUP BY i.order_id
), rev AS (
  SELECT order_id, review_score FROM (
    SELECT order_id, review_score, row_number() OVER (PARTITION BY order_id
             ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id ASC) AS rn
    FROM (SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp FROM order_reviews)
  ) WHERE rn = 1
), d AS (
  SELECT o.order_id,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS actual_days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
         order_delivered_customer_date > order_estimated_delivery_date AS is_late,
         dist.km, rev.review_score
  FROM shop_orders o
  LEFT JOIN dist ON dist.order_id = o.order_id
  LEFT JOIN rev ON rev.order_id = o.order_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), banded AS (
  SELECT *, CASE WHEN km IS NULL THEN 'unknown' WHEN km < 100 THEN 'under_100' WHEN km < 500 THEN '100_to_500'
                 WHEN km < 1000 THEN '500_to_1000' WHEN km < 2000 THEN '1000_to_2000' ELSE 'over_2000' END AS distance_band
  FROM d
), bands(band_order, distance_band) AS (
  VALUES (0, 'under_100'), (1, '100_to_500'), (2, '500_to_1000'), (3, '1000_to_2000'), (4, 'over_2000'), (5, 'unknown')
)
SELECT bands.band_order, bands.distance_band, count(banded.distance_band) AS orders, avg(km) AS mean_distance_km,
       avg(actual_days) AS mean_delivery_days, avg(estimated_days) AS mean_estimated_days,
       avg(CAST(is_late AS DOUBLE)) AS late_rate, count(review_score) AS reviewed_orders,
       avg(review_score) AS mean_review_score
FROM bands LEFT JOIN banded ON banded.distance_band = bands.distance_band
GROUP BY bands.band_order, bands.distance_band
