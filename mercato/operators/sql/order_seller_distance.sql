WITH gc AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM zip_points GROUP BY 1
)
SELECT i.order_id, avg(2 * 6371.0 * asin(sqrt(pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(c.lng)) / 2), 2)))) AS mean_distance_km, count(*) AS lines
FROM order_items i
LEFT JOIN sellers sl ON sl.seller_id = i.seller_id
LEFT JOIN gc s ON s.zip = sl.seller_zip_code_prefix
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN buyers b ON b.customer_id = o.customer_id
LEFT JOIN gc c ON c.zip = b.customer_zip_code_prefix
GROUP BY i.order_id
