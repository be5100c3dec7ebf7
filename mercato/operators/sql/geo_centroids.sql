WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_city, geolocation_state) AS rn
  FROM zip_points
)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
       max(geolocation_city) FILTER (WHERE rn = 1) AS city, max(geolocation_state) FILTER (WHERE rn = 1) AS state,
       count(*) AS points
FROM r GROUP BY 1
