-- Delivered current orders: pickup-to-drop great-circle km against invoiced km.
-- key: order_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), d AS (
  SELECT id AS order_id, cluster_id,
    (2 * 6371000 * asin(sqrt(CASE WHEN pow(sin(radians(CAST(fixes.delivered_lat AS DOUBLE) - CAST(fixes.pickup_lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(fixes.pickup_lat AS DOUBLE))) * cos(radians(CAST(fixes.delivered_lat AS DOUBLE))) * pow(sin(radians(CAST(fixes.delivered_lng AS DOUBLE) - CAST(fixes.pickup_long AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(fixes.delivered_lat AS DOUBLE) - CAST(fixes.pickup_lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(fixes.pickup_lat AS DOUBLE))) * cos(radians(CAST(fixes.delivered_lat AS DOUBLE))) * pow(sin(radians(CAST(fixes.delivered_lng AS DOUBLE) - CAST(fixes.pickup_long AS DOUBLE)) / 2), 2) END))) / 1000.0 AS gps_km,
    invoice.distance AS invoice_km
  FROM cur
  WHERE status = 5 AND invoice IS NOT NULL AND fixes IS NOT NULL AND fixes.pickup_lat IS NOT NULL
    AND fixes.pickup_long IS NOT NULL AND fixes.delivered_lat IS NOT NULL AND fixes.delivered_lng IS NOT NULL
    AND fixes.pickup_lat NOT IN (0, 28.47) AND fixes.delivered_lat <> 0
)
SELECT order_id, cluster_id, gps_km, invoice_km, CASE WHEN gps_km = 0 THEN NULL ELSE invoice_km / gps_km END AS ratio
FROM d
