-- Every rider's newest ping: greatest update_timestamp, ties by greatest id.
-- key: rider_id
SELECT rider_id, id AS ping_id, update_timestamp, latitude, longitude
FROM (SELECT DISTINCT * FROM rider_pings)
QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY update_timestamp DESC, id DESC) = 1
