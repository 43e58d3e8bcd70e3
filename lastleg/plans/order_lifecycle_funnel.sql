-- Per scheduled date and zone: current orders reaching each stage, and cancellations.
-- key: order_date, cluster_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT CAST(scheduled_time AS DATE) AS order_date, cluster_id, count(*) AS orders, count(allot_time) AS allotted,
  count(accept_time) AS accepted, count(pickup_time) AS picked_up, count(delivered_time) AS delivered,
  count(*) FILTER (WHERE status = 302) AS cancelled
FROM cur GROUP BY 1, 2
