-- Consecutive valid fixes of a rider implying over 120 km/h.
-- key: ping_id
WITH vp AS (
  SELECT DISTINCT * FROM rider_pings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), s AS (
  SELECT rider_id, id, update_timestamp, latitude, longitude,
    lag(id) OVER w AS prev_id, lag(update_timestamp) OVER w AS prev_ts,
    lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lng
  FROM vp WINDOW w AS (PARTITION BY rider_id ORDER BY update_timestamp, id)
), d AS (
  SELECT rider_id, id AS ping_id, prev_id AS prev_ping_id, ((epoch_us(update_timestamp) - epoch_us(prev_ts)) / 1000000.0) AS gap_seconds,
    (2 * 6371000 * asin(sqrt(CASE WHEN pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(prev_lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(prev_lat AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE))) * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(prev_lng AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(prev_lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(prev_lat AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE))) * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(prev_lng AS DOUBLE)) / 2), 2) END))) AS distance_m
  FROM s WHERE prev_ts < update_timestamp
)
SELECT rider_id, ping_id, prev_ping_id, gap_seconds, distance_m, distance_m / gap_seconds * 3.6 AS speed_kmh
FROM d WHERE distance_m / gap_seconds * 3.6 > 120
