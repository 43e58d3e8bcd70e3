-- key: rider_id, day
WITH current AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1),
marks AS (SELECT rider_id, attendancedate::DATE AS day, status FROM attendance_marks
          QUALIFY row_number() OVER (PARTITION BY rider_id, attendancedate ORDER BY timestamp_updated DESC, id DESC) = 1),
traces AS (
  SELECT rider_id, in_time::DATE AS day, 1 AS s, 0 AS p, 0 AS d FROM duty_sessions
  UNION ALL SELECT rider_id, update_timestamp::DATE, 0, 1, 0 FROM (SELECT DISTINCT id, rider_id, update_timestamp FROM rider_pings)
  UNION ALL SELECT rider_id, delivered_time::DATE, 0, 0, 1 FROM current WHERE status = 5
), days AS (
  SELECT rider_id, day, sum(s) AS s, sum(p) AS p, sum(d) AS d FROM traces WHERE rider_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT rider_id, day, m.status AS mark_status, coalesce(s, 0)::BIGINT AS sessions, coalesce(p, 0)::BIGINT AS pings,
  coalesce(d, 0)::BIGINT AS deliveries,
  CASE WHEN m.status = 0 AND coalesce(s, 0) + coalesce(p, 0) + coalesce(d, 0) = 0 THEN 'present without trace'
       WHEN m.status BETWEEN 1 AND 5 AND coalesce(s, 0) + coalesce(d, 0) > 0 THEN 'absent but worked'
       WHEN (m.status IS NULL OR m.status NOT BETWEEN 0 AND 5) AND coalesce(s, 0) + coalesce(d, 0) > 0 THEN 'unmarked but worked'
       ELSE 'consistent' END AS finding
FROM marks m FULL JOIN days USING (rider_id, day)
