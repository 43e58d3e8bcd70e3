-- Delivered current orders: the zone whose centre is nearest the drop fix, and whether it differs.
-- key: order_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), d AS (
  SELECT id AS order_id, cluster_id, fixes.delivered_lat AS lat, fixes.delivered_lng AS lng FROM cur
  WHERE status = 5 AND fixes.delivered_lat IS NOT NULL AND fixes.delivered_lng IS NOT NULL
    AND NOT (fixes.delivered_lat = 0 AND fixes.delivered_lng = 0)
), c AS (
  SELECT d.order_id, d.cluster_id, z.id AS zid, (2 * 6371000 * asin(sqrt(CASE WHEN pow(sin(radians(CAST(z.latitude AS DOUBLE) - CAST(d.lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(d.lat AS DOUBLE))) * cos(radians(CAST(z.latitude AS DOUBLE))) * pow(sin(radians(CAST(z.longitude AS DOUBLE) - CAST(d.lng AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(z.latitude AS DOUBLE) - CAST(d.lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(d.lat AS DOUBLE))) * cos(radians(CAST(z.latitude AS DOUBLE))) * pow(sin(radians(CAST(z.longitude AS DOUBLE) - CAST(d.lng AS DOUBLE)) / 2), 2) END))) AS dist
  FROM d, zones z WHERE z.latitude IS NOT NULL AND z.longitude IS NOT NULL
), best AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dist, zid) = 1
)
SELECT order_id, cluster_id, zid AS nearest_cluster_id, dist AS distance_m,
  cluster_id IS NULL OR cluster_id <> zid AS is_mismatch
FROM best
