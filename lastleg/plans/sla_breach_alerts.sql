-- key: order_id, kind
WITH newest AS (
  SELECT o.*, pickup_sla, delivered_sla
  FROM (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1) o
  JOIN outlets ON outlets.id = o.seller_id),
due AS (
  SELECT id, 'pickup' AS kind, seller_id, cluster_id, rider_id, order_time + to_minutes(coalesce(pickup_sla, 15)) AS due_at, pickup_time AS reached_at FROM newest
  UNION ALL
  SELECT id, 'delivery', seller_id, cluster_id, rider_id, order_time + to_minutes(coalesce(delivered_sla, 45)), delivered_time FROM newest),
late AS (SELECT * FROM due WHERE due_at <= TIMESTAMP '2024-01-30 18:00:00' AND (reached_at IS NULL OR reached_at >= due_at)),
then_status AS (
  SELECT l.id, l.kind, v.status FROM late l JOIN delivery_orders v ON v.id = l.id AND v.last_updated <= l.due_at
  QUALIFY row_number() OVER (PARTITION BY l.id, l.kind ORDER BY v.last_updated DESC, v.change_id DESC) = 1)
SELECT l.id AS order_id, l.kind, seller_id, cluster_id, rider_id, due_at, reached_at
FROM late l LEFT JOIN then_status s ON s.id = l.id AND s.kind = l.kind
WHERE s.status IS NULL OR s.status IN (0, 1, 2, 3, 4, 8)
