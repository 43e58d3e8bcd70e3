-- key: order_id
WITH current AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1),
orders AS (SELECT * FROM current WHERE status = 5 AND rider_id IS NOT NULL AND pickup_time < delivered_time),
pings AS (SELECT DISTINCT id, rider_id, update_timestamp, latitude::DOUBLE AS lat, longitude::DOUBLE AS lng FROM rider_pings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
points AS (
  SELECT id, 0 AS place, pickup_time AS moment, 0 AS ping, fixes.pickup_lat::DOUBLE AS lat, fixes.pickup_long::DOUBLE AS lng FROM orders
    WHERE fixes.pickup_lat NOT IN (0, 28.47) AND fixes.pickup_long IS NOT NULL
  UNION ALL SELECT o.id, 1, p.update_timestamp, p.id, p.lat, p.lng FROM orders o JOIN pings p
    ON o.rider_id = p.rider_id AND p.update_timestamp BETWEEN o.pickup_time AND o.delivered_time
  UNION ALL SELECT id, 2, delivered_time, 0, fixes.delivered_lat::DOUBLE, fixes.delivered_lng::DOUBLE FROM orders
    WHERE fixes.delivered_lat NOT IN (0, 28.47) AND fixes.delivered_lng IS NOT NULL
), steps AS (SELECT *, lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0 FROM points WINDOW w AS (PARTITION BY id ORDER BY place, moment, ping)),
tracks AS (
  SELECT id, count(*) FILTER (place = 1) AS pings, sum(2 * 6371 * asin((sqrt(pow(sin(radians(lat - lat0) / 2), 2)
    + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lng - lng0) / 2), 2))))) AS km
  FROM steps GROUP BY id)
SELECT o.id AS order_id, rider_id, coalesce(pings, 0) AS pings, km AS track_km, invoice.distance AS invoice_km,
  CASE WHEN km > 0 THEN invoice.distance / km END AS ratio
FROM orders o LEFT JOIN tracks USING (id)
