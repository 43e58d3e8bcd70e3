-- Per rider and day: orders scheduled, delivered, closed-session duty minutes and km between consecutive valid fixes.
-- key: rider_id, day
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), sch AS (
  SELECT rider_id, CAST(scheduled_time AS DATE) AS day, count(*) AS orders FROM cur WHERE rider_id IS NOT NULL GROUP BY 1, 2
), dl AS (
  SELECT rider_id, CAST(delivered_time AS DATE) AS day, count(*) AS delivered FROM cur
  WHERE rider_id IS NOT NULL AND status = 5 AND delivered_time IS NOT NULL GROUP BY 1, 2
), duty AS (
  SELECT rider_id, CAST(in_time AS DATE) AS day, sum(((epoch_us(out_time) - epoch_us(in_time)) / 60000000.0)) AS duty_minutes
  FROM duty_sessions WHERE out_time >= in_time GROUP BY 1, 2
), vp AS (
  SELECT DISTINCT * FROM rider_pings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), steps AS (
  SELECT rider_id, CAST(update_timestamp AS DATE) AS day,
    (2 * 6371000 * asin(sqrt(CASE WHEN pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(lag(latitude) OVER w AS DOUBLE)) / 2), 2) + cos(radians(CAST(lag(latitude) OVER w AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE))) * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(lag(longitude) OVER w AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(latitude AS DOUBLE) - CAST(lag(latitude) OVER w AS DOUBLE)) / 2), 2) + cos(radians(CAST(lag(latitude) OVER w AS DOUBLE))) * cos(radians(CAST(latitude AS DOUBLE))) * pow(sin(radians(CAST(longitude AS DOUBLE) - CAST(lag(longitude) OVER w AS DOUBLE)) / 2), 2) END))) AS step
  FROM vp WINDOW w AS (PARTITION BY rider_id, CAST(update_timestamp AS DATE) ORDER BY update_timestamp, id)
), dist AS (
  SELECT rider_id, day, sum(coalesce(step, 0.0)) / 1000.0 AS distance_km FROM steps GROUP BY 1, 2
), k AS (
  SELECT rider_id, day FROM sch UNION SELECT rider_id, day FROM dl UNION SELECT rider_id, day FROM duty
  UNION SELECT rider_id, day FROM dist
)
SELECT k.rider_id, k.day, coalesce(sch.orders, 0) AS orders, coalesce(dl.delivered, 0) AS delivered,
  coalesce(duty.duty_minutes, 0.0) AS duty_minutes, coalesce(dist.distance_km, 0.0) AS distance_km
FROM k
LEFT JOIN sch ON sch.rider_id = k.rider_id AND sch.day = k.day
LEFT JOIN dl ON dl.rider_id = k.rider_id AND dl.day = k.day
LEFT JOIN duty ON duty.rider_id = k.rider_id AND duty.day = k.day
LEFT JOIN dist ON dist.rider_id = k.rider_id AND dist.day = k.day
