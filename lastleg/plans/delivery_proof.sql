-- key: order_id
WITH current AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1),
orders AS (SELECT * FROM current WHERE status = 5 AND rider_id IS NOT NULL AND delivered_time IS NOT NULL),
pings AS (SELECT DISTINCT id, rider_id, update_timestamp, latitude::DOUBLE AS lat, longitude::DOUBLE AS lng FROM rider_pings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
seen AS (
  SELECT o.id, abs(epoch_us(update_timestamp) - epoch_us(delivered_time)) / 1e6 AS seconds,
    2 * 6371000 * asin((sqrt(pow(sin(radians(p.lat - o.latitude::DOUBLE) / 2), 2)
    + cos(radians(p.lat)) * cos(radians(o.latitude::DOUBLE)) * pow(sin(radians(p.lng - o.longitude::DOUBLE) / 2), 2)))) AS away
  FROM orders o JOIN pings p ON o.rider_id = p.rider_id
    AND p.update_timestamp BETWEEN delivered_time - INTERVAL 15 MINUTE AND delivered_time + INTERVAL 15 MINUTE
), counts AS (SELECT id, count(*) AS pings, min(away) AS nearest_m, count(*) FILTER (away > 1000 + seconds * 120 / 3.6) AS contradicting FROM seen GROUP BY id)
SELECT o.id AS order_id, o.rider_id, coalesce(pings, 0) AS pings, nearest_m, coalesce(contradicting, 0) AS contradicting,
  CASE WHEN contradicting > 0 THEN 'contradicted' WHEN o.id IN (SELECT order_id FROM code_checks WHERE is_verified = 1) THEN 'confirmed'
    WHEN nearest_m IS NOT NULL THEN 'possible' ELSE 'unknown' END AS finding
FROM orders o LEFT JOIN counts USING (id)
