-- Per chain and order date: current orders, cancellations, share meeting both SLAs, mean delivery minutes.
-- key: chain_id, order_date
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), j AS (
  SELECT s.chain_id, CAST(o.order_time AS DATE) AS order_date, o.status,
    coalesce(((epoch_us(o.pickup_time) - epoch_us(o.order_time)) / 60000000.0) < coalesce(s.pickup_sla, 15), false)
      AND coalesce(((epoch_us(o.delivered_time) - epoch_us(o.order_time)) / 60000000.0) < coalesce(s.delivered_sla, 45), false) AS met,
    CASE WHEN o.status = 5 AND o.delivered_time IS NOT NULL
      THEN (epoch_us(o.delivered_time) - epoch_us(o.order_time)) / 60000000.0 END AS delivery_minutes
  FROM cur o JOIN outlets s ON s.id = o.seller_id
)
SELECT chain_id, order_date, count(*) AS orders, count(*) FILTER (WHERE status = 302) AS cancelled,
  count(*) FILTER (WHERE met) / count(*) AS sla_met_share, avg(delivery_minutes) AS avg_delivery_minutes
FROM j GROUP BY 1, 2
