-- Per rider: today's current orders and those cancelled or rejected.
-- key: rider_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT rider_id, count(*) AS order_count, count(*) FILTER (WHERE status IN (302, 403, 503)) AS cancelled_order
FROM cur
WHERE rider_id IS NOT NULL AND scheduled_time >= TIMESTAMP '2024-01-30 00:00:00' AND scheduled_time < TIMESTAMP '2024-01-31 00:00:00'
GROUP BY rider_id
