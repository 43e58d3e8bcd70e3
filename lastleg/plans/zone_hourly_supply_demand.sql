-- Per zone and hour: orders scheduled against the zone's riders on duty at any time in the hour.
-- key: cluster_id, hour
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), demand AS (
  SELECT cluster_id, date_trunc('hour', scheduled_time) AS hour, count(*) AS orders
  FROM cur WHERE cluster_id IS NOT NULL GROUP BY 1, 2
), hrs AS (
  SELECT s.rider_id, unnest(generate_series(date_trunc('hour', s.in_time),
      date_trunc('hour', greatest(s.in_time, coalesce(s.out_time, greatest(TIMESTAMP '2024-01-30 18:00:00', s.in_time)) - INTERVAL 1 MICROSECOND)), INTERVAL 1 HOUR)) AS hour
  FROM duty_sessions s WHERE s.out_time IS NULL OR s.out_time >= s.in_time
), supply AS (
  SELECT r.cluster_id, h.hour, count(DISTINCT h.rider_id) AS riders_on_duty
  FROM hrs h JOIN riders r ON r.id = h.rider_id WHERE r.cluster_id IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT coalesce(d.cluster_id, s.cluster_id) AS cluster_id, coalesce(d.hour, s.hour) AS hour,
    coalesce(d.orders, 0) AS orders, coalesce(s.riders_on_duty, 0) AS riders_on_duty
  FROM demand d FULL OUTER JOIN supply s ON d.cluster_id = s.cluster_id AND d.hour = s.hour
)
SELECT cluster_id, hour, orders, riders_on_duty,
  CASE WHEN riders_on_duty = 0 THEN NULL ELSE orders / riders_on_duty END AS orders_per_rider
FROM j
