-- Per rider: latest session start, latest recorded end, and whether the latest-started session is open.
-- key: rider_id
WITH ls AS (
  SELECT a.rider_id, a.in_time, a.out_time, CASE WHEN l.out_time IS NULL THEN 1 ELSE 0 END AS ridersession
  FROM (SELECT rider_id, max(in_time) AS in_time, max(out_time) AS out_time FROM duty_sessions GROUP BY rider_id) a
  JOIN (SELECT * FROM duty_sessions
        QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY in_time DESC, id DESC) = 1) l
    ON l.rider_id = a.rider_id
)
SELECT rider_id, in_time, out_time, ridersession FROM ls
