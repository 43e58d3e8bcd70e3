-- Each rider's ping of the day with the greatest id.
-- key: rider_id
SELECT rider_id, id AS ping_id, update_timestamp, latitude AS rider_lat, longitude AS rider_lng,
  CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS rider_location
FROM rider_pings
WHERE update_timestamp >= TIMESTAMP '2024-01-30 00:00:00' AND update_timestamp < TIMESTAMP '2024-01-31 00:00:00'
QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY id DESC) = 1
