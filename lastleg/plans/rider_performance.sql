-- Scorecard of active riders in city NGT: today's orders, tier, session, attendance, zone load, ping distance.
-- key: rider_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), eligible AS (
  SELECT o.* FROM cur o
  JOIN zones z ON z.id = o.cluster_id
  JOIN outlets s ON s.id = o.seller_id
  WHERE o.scheduled_time >= TIMESTAMP '2024-01-30 00:00:00' AND o.scheduled_time < TIMESTAMP '2024-01-31 00:00:00'
    AND z.city = 'NGT' AND lower(z.cluster_name) NOT LIKE '%test%' AND lower(z.cluster_name) NOT LIKE '%hub%'
    AND o.source <> 9 AND s.chain_id <> 85 AND s.outlet_name IS NOT NULL
    AND lower(s.outlet_name) NOT LIKE '%reverse%' AND o.status IN (0, 1, 2, 3, 4, 5, 6, 8)
), load AS (
  SELECT cluster_id, count(*) AS cluster_orders, count(DISTINCT rider_id) AS cluster_riders,
    CAST(round(CAST(count(*) AS DECIMAL(20, 6)) / nullif(count(DISTINCT rider_id), 0), 1) AS DOUBLE) AS cluster_avg
  FROM eligible GROUP BY cluster_id
), counts AS (
  SELECT rider_id, count(*) AS order_count, count(*) FILTER (WHERE status IN (302, 403, 503)) AS cancelled_order
  FROM cur WHERE rider_id IS NOT NULL AND scheduled_time >= TIMESTAMP '2024-01-30 00:00:00' AND scheduled_time < TIMESTAMP '2024-01-31 00:00:00'
  GROUP BY rider_id
), open_s AS (
  SELECT DISTINCT rider_id FROM duty_sessions
  WHERE in_time >= TIMESTAMP '2024-01-30 00:00:00' AND in_time < TIMESTAMP '2024-01-31 00:00:00' AND out_time IS NULL
), m AS (
  SELECT * FROM attendance_marks WHERE attendancedate = DATE '2024-01-30'
  QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY timestamp_updated DESC, id DESC) = 1
), p AS (
  SELECT * FROM rider_pings WHERE update_timestamp >= TIMESTAMP '2024-01-30 00:00:00' AND update_timestamp < TIMESTAMP '2024-01-31 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY id DESC) = 1
)
SELECT r.id AS rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.profile.role AS role, r.date_of_join,
  CASE r.profile.shift_type WHEN 0 THEN '4_hour_shift' WHEN 1 THEN '9_hour_shift' WHEN 2 THEN '11_hour_shift'
    WHEN 3 THEN 'Break_shift' END AS shift_type,
  r.allotted_phone, z.id AS cluster_id, z.cluster_name, CAST(NULL AS VARCHAR) AS team_lead, z.city,
  z.latitude AS cluster_lat, z.longitude AS cluster_lng, CAST(z.latitude AS VARCHAR) || ',' || CAST(z.longitude AS VARCHAR) AS cluster_location,
  CASE WHEN r.profile.role = 'FT' AND c.order_count < 8 THEN 'low_performing'
       WHEN r.profile.role = 'PRT' AND c.order_count < 4 THEN 'low_performing'
       WHEN r.profile.role = 'FT' AND c.order_count > 7 THEN 'performing'
       WHEN r.profile.role = 'PRT' AND c.order_count > 3 THEN 'performing'
       ELSE 'no_orders' END AS performance,
  CASE WHEN os.rider_id IS NOT NULL THEN 'Session_ON' ELSE 'Session_OFF' END AS session,
  coalesce(c.order_count, 0) AS order_count, coalesce(c.cancelled_order, 0) AS cancelled_order,
  CASE WHEN m.rider_id IS NULL THEN NULL ELSE
    CASE m.status WHEN 0 THEN 'Present' WHEN 1 THEN 'LWA' WHEN 2 THEN 'LWOA' WHEN 3 THEN 'sick LEAVE WITH approval'
      WHEN 4 THEN 'sick LEAVE without approval' WHEN 5 THEN 'Weekly off' WHEN -1 THEN 'NOT Marked' ELSE '-' END
  END AS attendance_status,
  m.total_working_hours, l.cluster_orders, l.cluster_riders, l.cluster_avg,
  p.latitude AS rider_lat, p.longitude AS rider_lng, CAST(p.latitude AS VARCHAR) || ',' || CAST(p.longitude AS VARCHAR) AS rider_location,
  (2 * 6367000 * asin(sqrt(CASE WHEN pow(sin(radians(CAST(z.latitude AS DOUBLE) - CAST(p.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(p.latitude AS DOUBLE))) * cos(radians(CAST(z.latitude AS DOUBLE))) * pow(sin(radians(CAST(z.longitude AS DOUBLE) - CAST(p.longitude AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(z.latitude AS DOUBLE) - CAST(p.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(p.latitude AS DOUBLE))) * cos(radians(CAST(z.latitude AS DOUBLE))) * pow(sin(radians(CAST(z.longitude AS DOUBLE) - CAST(p.longitude AS DOUBLE)) / 2), 2) END))) AS distance_m
FROM riders r
JOIN zones z ON z.id = r.cluster_id
LEFT JOIN counts c ON c.rider_id = r.id
LEFT JOIN open_s os ON os.rider_id = r.id
LEFT JOIN m ON m.rider_id = r.id
LEFT JOIN load l ON l.cluster_id = z.id
LEFT JOIN p ON p.rider_id = r.id
WHERE r.status = 1 AND z.city = 'NGT' AND lower(z.cluster_name) NOT LIKE '%test%'
  AND lower(z.cluster_name) NOT LIKE '%hub%' AND lower(r.profile.first_name) NOT LIKE '%dummy%'
