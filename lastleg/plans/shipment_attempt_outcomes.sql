-- Per shipment in the log: attempts, failed attempts, delivered, delivered at the first attempt.
-- key: delivery_request_id
WITH st AS (SELECT DISTINCT * FROM shipment_states), a AS (
  SELECT delivery_request_id, count(*) FILTER (WHERE new_state = 3) AS attempts,
    count(*) FILTER (WHERE new_state IN (13, 14)) AS failed, bool_or(new_state = 4) AS delivered
  FROM st GROUP BY delivery_request_id
)
SELECT delivery_request_id, attempts, failed, delivered, delivered AND attempts = 1 AS first_attempt_success FROM a
