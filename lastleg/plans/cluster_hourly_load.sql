-- Per zone and scheduled hour: orders, distinct riders, deliveries and orders per rider.
-- key: cluster_id, hour
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT cluster_id, date_trunc('hour', scheduled_time) AS hour, count(*) AS orders, count(DISTINCT rider_id) AS riders,
  count(*) FILTER (WHERE status = 5) AS delivered, count(*) / nullif(count(DISTINCT rider_id), 0) AS orders_per_rider
FROM cur WHERE cluster_id IS NOT NULL GROUP BY 1, 2
