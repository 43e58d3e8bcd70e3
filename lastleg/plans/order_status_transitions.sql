-- Status changes between consecutive versions of an order, counted per (from, to).
-- key: from_status, to_status
WITH ch AS (SELECT DISTINCT * FROM delivery_orders), s AS (
  SELECT id, status, lag(status) OVER (PARTITION BY id ORDER BY last_updated, change_id) AS prev FROM ch
)
SELECT prev AS from_status, status AS to_status, count(*) AS transitions, count(DISTINCT id) AS orders
FROM s WHERE prev IS NOT NULL AND prev <> status GROUP BY 1, 2
