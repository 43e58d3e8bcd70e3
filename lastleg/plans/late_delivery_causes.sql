-- key: order_id
WITH current AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1),
orders AS (SELECT o.*, coalesce(s.delivered_sla, 45) AS sla FROM current o JOIN outlets s ON s.id = seller_id
  WHERE o.status = 5 AND delivered_time >= order_time),
moments AS (
  SELECT id, cluster_id, unnest([0, 1, 2, 3, 4, 5]) AS place,
    unnest([order_time, scheduled_time, allot_time, accept_time, pickup_time, delivered_time]) AS moment FROM orders
), checked AS (
  SELECT *, min(moment) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later,
    first_value(moment) OVER (PARTITION BY id ORDER BY place) AS ordered FROM moments
), kept AS (SELECT * FROM checked WHERE place IN (0, 5) OR (moment >= ordered AND moment <= later)),
stages AS (SELECT *, epoch_us(moment) - epoch_us(lag(moment) OVER (PARTITION BY id ORDER BY place)) AS length FROM kept),
usual AS (SELECT cluster_id, place, median(length) AS median FROM stages WHERE place > 0 GROUP BY ALL),
compared AS (
  SELECT s.*, median, row_number() OVER (PARTITION BY id ORDER BY length - median DESC, s.place) AS worst
  FROM stages s JOIN usual u ON s.place = u.place AND s.cluster_id IS NOT DISTINCT FROM u.cluster_id)
SELECT o.id AS order_id, o.cluster_id, (epoch_us(delivered_time) - epoch_us(order_time)) / 1e6 - sla * 60 AS late_seconds,
  ['scheduling', 'allotment', 'acceptance', 'pickup', 'delivery'][place] AS cause, length / 1e6 AS stage_seconds, median / 1e6 AS usual_seconds
FROM orders o JOIN compared c ON o.id = c.id AND worst = 1
WHERE epoch_us(delivered_time) - epoch_us(order_time) >= sla::BIGINT * 60000000
