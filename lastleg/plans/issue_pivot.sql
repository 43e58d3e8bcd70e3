-- Per rider: today's orders per issue code as count (null when zero) and latest scheduled date.
-- key: rider_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT rider_id,
  max(CASE WHEN issue = 0 THEN CAST(scheduled_time AS DATE) END) AS no_issue_time,
  nullif(count(*) FILTER (WHERE issue = 0), 0) AS no_issue_count,
  max(CASE WHEN issue = 1 THEN CAST(scheduled_time AS DATE) END) AS rider_not_reachable_time,
  nullif(count(*) FILTER (WHERE issue = 1), 0) AS rider_not_reachable_count,
  max(CASE WHEN issue = 2 THEN CAST(scheduled_time AS DATE) END) AS rider_delayed_time,
  nullif(count(*) FILTER (WHERE issue = 2), 0) AS rider_delayed_count,
  max(CASE WHEN issue = 3 THEN CAST(scheduled_time AS DATE) END) AS rider_not_groomed_properly_time,
  nullif(count(*) FILTER (WHERE issue = 3), 0) AS rider_not_groomed_properly_count,
  max(CASE WHEN issue = 4 THEN CAST(scheduled_time AS DATE) END) AS rider_not_carrying_float_money_time,
  nullif(count(*) FILTER (WHERE issue = 4), 0) AS rider_not_carrying_float_money_count,
  max(CASE WHEN issue = 5 THEN CAST(scheduled_time AS DATE) END) AS rider_misbehaved_time,
  nullif(count(*) FILTER (WHERE issue = 5), 0) AS rider_misbehaved_count,
  max(CASE WHEN issue = 6 THEN CAST(scheduled_time AS DATE) END) AS delivery_delayed_by_rider_time,
  nullif(count(*) FILTER (WHERE issue = 6), 0) AS delivery_delayed_by_rider_count,
  max(CASE WHEN issue = 7 THEN CAST(scheduled_time AS DATE) END) AS rider_not_reached_time,
  nullif(count(*) FILTER (WHERE issue = 7), 0) AS rider_not_reached_count,
  max(CASE WHEN issue = 8 THEN CAST(scheduled_time AS DATE) END) AS not_delivered_time,
  nullif(count(*) FILTER (WHERE issue = 8), 0) AS not_delivered_count,
  max(CASE WHEN issue = 9 THEN CAST(scheduled_time AS DATE) END) AS rider_not_assigned_time,
  nullif(count(*) FILTER (WHERE issue = 9), 0) AS rider_not_assigned_count,
  max(CASE WHEN issue = 10 THEN CAST(scheduled_time AS DATE) END) AS rider_not_carrying_bag_time,
  nullif(count(*) FILTER (WHERE issue = 10), 0) AS rider_not_carrying_bag_count
FROM cur
WHERE rider_id IS NOT NULL AND scheduled_time >= TIMESTAMP '2024-01-30 00:00:00' AND scheduled_time < TIMESTAMP '2024-01-31 00:00:00'
GROUP BY rider_id
