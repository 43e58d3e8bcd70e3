-- Newest ping per rider among pings at most 15 minutes before the clock (or later).
-- key: rider_id
SELECT rider_id, id AS ping_id, update_timestamp, CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS rider_location
FROM rider_pings
WHERE update_timestamp >= TIMESTAMP '2024-01-30 18:00:00' - INTERVAL 15 MINUTE
QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY update_timestamp DESC, id DESC) = 1
