-- Verified code checks confirmed more than 500 m from the order's drop fix.
-- key: order_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), d AS (
  SELECT c.order_id, o.rider_id, o.cluster_id, c.timestamp_verified,
    (2 * 6371000 * asin(sqrt(CASE WHEN pow(sin(radians(CAST(o.fixes.delivered_lat AS DOUBLE) - CAST(c.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(c.latitude AS DOUBLE))) * cos(radians(CAST(o.fixes.delivered_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.delivered_lng AS DOUBLE) - CAST(c.longitude AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(o.fixes.delivered_lat AS DOUBLE) - CAST(c.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(c.latitude AS DOUBLE))) * cos(radians(CAST(o.fixes.delivered_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.delivered_lng AS DOUBLE) - CAST(c.longitude AS DOUBLE)) / 2), 2) END))) AS distance_m
  FROM code_checks c JOIN cur o ON o.id = c.order_id
  WHERE c.is_verified = 1 AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL
    AND o.fixes.delivered_lat IS NOT NULL AND o.fixes.delivered_lng IS NOT NULL
    AND NOT (c.latitude = 0 AND c.longitude = 0) AND NOT (o.fixes.delivered_lat = 0 AND o.fixes.delivered_lng = 0)
)
SELECT * FROM d WHERE distance_m > 500
