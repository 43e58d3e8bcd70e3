-- Per zone and hour: hours with current orders scheduled but no rider of the zone on duty in the hour.
-- key: cluster_id, hour
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), demand AS (
  SELECT cluster_id, date_trunc('hour', scheduled_time) AS hour, count(*) AS orders
  FROM cur WHERE cluster_id IS NOT NULL GROUP BY 1, 2
), hrs AS (
  SELECT s.rider_id, unnest(generate_series(date_trunc('hour', s.in_time),
      date_trunc('hour', greatest(s.in_time, coalesce(s.out_time, greatest(TIMESTAMP '2024-01-30 18:00:00', s.in_time)) - INTERVAL 1 MICROSECOND)), INTERVAL 1 HOUR)) AS hour
  FROM duty_sessions s WHERE s.out_time IS NULL OR s.out_time >= s.in_time
), supply AS (
  SELECT DISTINCT r.cluster_id, h.hour FROM hrs h JOIN riders r ON r.id = h.rider_id WHERE r.cluster_id IS NOT NULL
)
SELECT d.cluster_id, CAST(d.hour AS DATE) AS day, d.hour, d.orders
FROM demand d WHERE NOT EXISTS (SELECT 1 FROM supply s WHERE s.cluster_id = d.cluster_id AND s.hour = d.hour)
