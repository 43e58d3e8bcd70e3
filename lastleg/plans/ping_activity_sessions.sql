-- Each rider's pings split into sessions at gaps of more than ten minutes.
-- key: rider_id, session_start
WITH pg AS (SELECT DISTINCT * FROM rider_pings), f AS (
  SELECT rider_id, id, update_timestamp,
    CASE WHEN lag(update_timestamp) OVER w IS NULL
          OR epoch_us(update_timestamp) - epoch_us(lag(update_timestamp) OVER w) > 600000000 THEN 1 ELSE 0 END AS brk
  FROM pg WINDOW w AS (PARTITION BY rider_id ORDER BY update_timestamp, id)
), g AS (
  SELECT *, sum(brk) OVER (PARTITION BY rider_id ORDER BY update_timestamp, id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM f
)
SELECT rider_id, min(update_timestamp) AS session_start, max(update_timestamp) AS session_end, count(*) AS pings,
  CAST(trunc((epoch_us(max(update_timestamp)) - epoch_us(min(update_timestamp))) / 1000000.0) AS BIGINT) AS duration_seconds
FROM g GROUP BY rider_id, sid
