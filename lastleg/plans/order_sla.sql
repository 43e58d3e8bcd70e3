-- Orders placed today against their chain's pickup and delivery SLA, with call counts.
WITH passing AS (
  SELECT o.*, s.outlet_name, s.chain_id, s.pickup_sla AS s_pickup_sla, s.delivered_sla AS s_delivered_sla,
         z.cluster_name, z.city
  FROM delivery_orders o
  JOIN outlets s ON s.id = o.seller_id
  JOIN zones z ON z.id = o.cluster_id
  WHERE o.order_time >= TIMESTAMP '2024-01-30 00:00:00' AND o.order_time < TIMESTAMP '2024-01-31 00:00:00'
), latest AS (
  SELECT * FROM passing QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1
), calls AS (
  SELECT DISTINCT * FROM order_calls
), cs AS (
  SELECT order_id,
    count(*) FILTER (WHERE lower(trim(call_to)) = 'rider') AS rider_calls,
    count(*) FILTER (WHERE lower(trim(call_to)) = 'seller') AS seller_calls,
    max(created) AS last_called_at
  FROM calls GROUP BY order_id
), j AS (
  SELECT l.*, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, coalesce(l.s_pickup_sla, 15) AS p_sla,
    coalesce(l.s_delivered_sla, 45) AS d_sla, cs.rider_calls, cs.seller_calls, cs.last_called_at
  FROM latest l LEFT JOIN riders r ON r.id = l.rider_id LEFT JOIN cs ON cs.order_id = l.id
)
SELECT id AS order_id, CAST(order_time AS DATE) AS order_date, seller_id, outlet_name, chain_id, cluster_id,
  cluster_name, city, rider_id, rider_name, order_time, allot_time, pickup_time, delivered_time,
  p_sla AS pickup_sla, d_sla AS delivered_sla, last_updated,
  coalesce(rider_calls, 0) AS rider_calls, coalesce(seller_calls, 0) AS seller_calls, last_called_at,
  CASE WHEN ((epoch_us(pickup_time) - epoch_us(order_time)) / 60000000.0) < p_sla THEN 1 ELSE 0 END AS met_pickup_sla,
  CASE WHEN ((epoch_us(delivered_time) - epoch_us(order_time)) / 60000000.0) < d_sla THEN 1 ELSE 0 END AS met_delivery_sla,
  CASE WHEN ((epoch_us(pickup_time) - epoch_us(order_time)) / 60000000.0) < p_sla
        AND ((epoch_us(delivered_time) - epoch_us(order_time)) / 60000000.0) < d_sla THEN 1 ELSE 0 END AS met_sla
FROM j
