-- Per rider and UTC day: valid fixes and kilometres summed over consecutive fixes of that day.
-- key: rider_id, day
WITH vp AS (
  SELECT DISTINCT * FROM rider_pings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), s AS (
  SELECT rider_id, CAST(update_timestamp AS DATE) AS day,
    (2 * 6371000 * asin(sqrt(CASE WHEN pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(lag(latitude) OVER w AS DOUBLE)) / 2), 2) + cos(radians(CAST(lag(latitude) OVER w AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE))) * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(lag(longitude) OVER w AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(lag(latitude) OVER w AS DOUBLE)) / 2), 2) + cos(radians(CAST(lag(latitude) OVER w AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE))) * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(lag(longitude) OVER w AS DOUBLE)) / 2), 2) END))) AS step
  FROM vp
  WINDOW w AS (PARTITION BY rider_id, CAST(update_timestamp AS DATE) ORDER BY update_timestamp, id)
)
SELECT rider_id, day, count(*) AS pings, sum(coalesce(step, 0.0)) / 1000.0 AS distance_km
FROM s GROUP BY rider_id, day
