WITH gc AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM zip_points GROUP BY 1
),
r AS (
  SELECT b.customer_unique_id, gc.lat, gc.lng,
         row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY gc.lat IS NULL, b.customer_id) AS rn
  FROM buyers b LEFT JOIN gc ON gc.zip = b.customer_zip_code_prefix
)
SELECT customer_unique_id, lat, lng FROM r WHERE rn = 1
