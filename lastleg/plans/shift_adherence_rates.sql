-- Per rider zone and date: marks, present, late clock-ins, early clock-outs, present without clock-in.
-- key: cluster_id, attendancedate
WITH m AS (
  SELECT * FROM attendance_marks
  QUALIFY row_number() OVER (PARTITION BY rider_id, attendancedate ORDER BY timestamp_updated DESC, id DESC) = 1
)
SELECT r.cluster_id, m.attendancedate, count(*) AS marked, count(*) FILTER (WHERE m.status = 0) AS present,
  count(*) FILTER (WHERE ((epoch_us(m.actual_intime) - epoch_us(m.expected_intime)) / 60000000.0) >= 15) AS late_in,
  count(*) FILTER (WHERE ((epoch_us(m.expected_outtime) - epoch_us(m.actual_outtime)) / 60000000.0) >= 15) AS early_out,
  count(*) FILTER (WHERE m.status = 0 AND m.actual_intime IS NULL) AS missing_in
FROM m JOIN riders r ON r.id = m.rider_id
GROUP BY r.cluster_id, m.attendancedate
