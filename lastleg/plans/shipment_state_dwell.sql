-- Per state: steps to the next logged state, mean and longest dwell in minutes.
-- key: new_state
WITH st AS (SELECT DISTINCT * FROM shipment_states), n AS (
  SELECT new_state, action_time,
    lead(action_time) OVER (PARTITION BY delivery_request_id ORDER BY action_time, id) AS next_t
  FROM st
)
SELECT new_state, count(*) AS steps, avg(((epoch_us(next_t) - epoch_us(action_time)) / 60000000.0)) AS avg_dwell_minutes,
  max(((epoch_us(next_t) - epoch_us(action_time)) / 60000000.0)) AS max_dwell_minutes
FROM n WHERE next_t IS NOT NULL GROUP BY new_state
