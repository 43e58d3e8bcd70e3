-- Per rider and day: duty minutes, open and inverted sessions, deliveries and deliveries per duty hour.
-- key: rider_id, day
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), duty AS (
  SELECT rider_id, CAST(in_time AS DATE) AS day,
    sum(CASE WHEN out_time >= in_time THEN ((epoch_us(out_time) - epoch_us(in_time)) / 60000000.0) END) AS duty_minutes,
    count(*) FILTER (WHERE out_time IS NULL) AS open_sessions,
    count(*) FILTER (WHERE out_time < in_time) AS bad_sessions
  FROM duty_sessions GROUP BY 1, 2
), dl AS (
  SELECT rider_id, CAST(delivered_time AS DATE) AS day, count(*) AS delivered
  FROM cur WHERE status = 5 AND rider_id IS NOT NULL AND delivered_time IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT coalesce(duty.rider_id, dl.rider_id) AS rider_id, coalesce(duty.day, dl.day) AS day,
    coalesce(duty.duty_minutes, 0.0) AS duty_minutes, coalesce(duty.open_sessions, 0) AS open_sessions,
    coalesce(duty.bad_sessions, 0) AS bad_sessions, coalesce(dl.delivered, 0) AS delivered
  FROM duty FULL OUTER JOIN dl ON duty.rider_id = dl.rider_id AND duty.day = dl.day
)
SELECT rider_id, day, duty_minutes, open_sessions, bad_sessions, delivered,
  CASE WHEN duty_minutes = 0 THEN NULL ELSE delivered / (duty_minutes / 60.0) END AS per_hour
FROM j
