WITH gc AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM zip_points GROUP BY 1
),
o AS (
  SELECT o.order_id, b.customer_unique_id AS cu, b.customer_zip_code_prefix AS zip
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp <= TIMESTAMP '2018-02-01 00:00:00'
),
a AS (SELECT cu, zip FROM o),
bz AS (SELECT o.cu, sl.seller_zip_code_prefix AS zip FROM o JOIN order_items i ON i.order_id = o.order_id JOIN sellers sl ON sl.seller_id = i.seller_id),
per AS (
  SELECT a.cu, avg(2 * 6371.0 * asin(sqrt(pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(c.lng)) / 2), 2)))) AS d
  FROM a JOIN gc c ON c.zip = a.zip JOIN bz ON bz.cu = a.cu JOIN gc s ON s.zip = bz.zip
  GROUP BY a.cu
),
fill AS (SELECT coalesce(avg(d), 600.0) AS f FROM per)
SELECT p.cu AS customer_unique_id, coalesce(per.d, (SELECT f FROM fill)) AS distance_km, per.d IS NULL AS imputed
FROM (SELECT DISTINCT cu FROM o) p LEFT JOIN per ON per.cu = p.cu
