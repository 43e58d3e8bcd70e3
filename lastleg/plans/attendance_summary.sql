-- Per rider over all dates: attendance kinds, late clock-ins and mean hours.
-- key: rider_id
WITH m AS (
  SELECT * FROM attendance_marks
  QUALIFY row_number() OVER (PARTITION BY rider_id, attendancedate ORDER BY timestamp_updated DESC, id DESC) = 1
)
SELECT rider_id, count(*) AS days, count(*) FILTER (WHERE status = 0) AS present,
  count(*) FILTER (WHERE status BETWEEN 1 AND 4) AS leave, count(*) FILTER (WHERE status = 5) AS weekly_off,
  count(*) FILTER (WHERE status IS NULL OR status NOT BETWEEN 0 AND 5) AS not_marked,
  count(*) FILTER (WHERE ((epoch_us(actual_intime) - epoch_us(expected_intime)) / 60000000.0) >= 15) AS late_in,
  avg(total_working_hours) AS avg_hours
FROM m GROUP BY rider_id
