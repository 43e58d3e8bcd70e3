-- Per chain and order date: current orders meeting the pickup SLA, the delivery SLA and both.
-- key: chain_id, order_date
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), j AS (
  SELECT s.chain_id, CAST(o.order_time AS DATE) AS order_date,
    coalesce(((epoch_us(o.pickup_time) - epoch_us(o.order_time)) / 60000000.0) < coalesce(s.pickup_sla, 15), false) AS mp,
    coalesce(((epoch_us(o.delivered_time) - epoch_us(o.order_time)) / 60000000.0) < coalesce(s.delivered_sla, 45), false) AS md
  FROM cur o JOIN outlets s ON s.id = o.seller_id
)
SELECT chain_id, order_date, count(*) AS orders, count(*) FILTER (WHERE mp) AS met_pickup,
  count(*) FILTER (WHERE md) AS met_delivery, count(*) FILTER (WHERE mp AND md) AS met_both,
  count(*) FILTER (WHERE mp AND md) / count(*) AS met_rate
FROM j GROUP BY 1, 2
