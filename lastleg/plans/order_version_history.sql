-- Each distinct change with the interval during which it was its order's current state.
-- key: change_id
WITH ch AS (SELECT DISTINCT * FROM delivery_orders)
SELECT change_id, id AS order_id, status, rider_id, last_updated AS valid_from,
  lead(last_updated) OVER w AS valid_to, lead(last_updated) OVER w IS NULL AS is_current
FROM ch WINDOW w AS (PARTITION BY id ORDER BY last_updated, change_id)
