-- Orders whose pickup fix is over 200 m from the outlet or drop fix over 1,000 m from the address.
WITH cand AS (
  SELECT o.*, s.outlet_name, z.cluster_name, z.operational_city, r.allotted_phone, r.profile.first_name || ' ' || r.profile.last_name AS rider_name,
    round((2 * 6371000 * asin(sqrt((CASE WHEN pow(sin(radians(CAST(o.fixes.pickup_lat AS DOUBLE) - CAST(s.address_lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(s.address_lat AS DOUBLE))) * cos(radians(CAST(o.fixes.pickup_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.pickup_long AS DOUBLE) - CAST(s.address_lng AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(o.fixes.pickup_lat AS DOUBLE) - CAST(s.address_lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(s.address_lat AS DOUBLE))) * cos(radians(CAST(o.fixes.pickup_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.pickup_long AS DOUBLE) - CAST(s.address_lng AS DOUBLE)) / 2), 2) END)))), 2) AS p_m,
    round((2 * 6371000 * asin(sqrt((CASE WHEN pow(sin(radians(CAST(o.fixes.delivered_lat AS DOUBLE) - CAST(o.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(o.latitude AS DOUBLE))) * cos(radians(CAST(o.fixes.delivered_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.delivered_lng AS DOUBLE) - CAST(o.longitude AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(o.fixes.delivered_lat AS DOUBLE) - CAST(o.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(o.latitude AS DOUBLE))) * cos(radians(CAST(o.fixes.delivered_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.delivered_lng AS DOUBLE) - CAST(o.longitude AS DOUBLE)) / 2), 2) END)))), 2) AS d_m
  FROM delivery_orders o
  JOIN outlets s ON s.id = o.seller_id
  JOIN zones z ON z.id = o.cluster_id
  JOIN riders r ON r.id = o.rider_id
  WHERE r.profile IS NOT NULL AND o.fixes IS NOT NULL AND s.status = 1 AND o.source = 0
    AND (lower(z.cluster_name) LIKE '%alder%' OR lower(z.cluster_name) LIKE '%birch%'
         OR lower(z.cluster_name) LIKE '%cedar%' OR lower(z.cluster_name) LIKE '%dunmore%'
         OR lower(z.cluster_name) LIKE '%elm%')
    AND lower(z.cluster_name) NOT LIKE '%hub%'
    AND ((s.outlet_name IS NOT NULL AND lower(s.outlet_name) NOT LIKE '%basket%')
         OR lower(o.awb) LIKE '%express%')
    AND o.fixes.pickup_lat IS NOT NULL AND o.fixes.pickup_lat NOT IN (0, 28.47)
    AND o.fixes.delivered_lat IS NOT NULL AND o.fixes.delivered_lat NOT IN (0, 28.47)
), passing AS (
  SELECT * FROM cand WHERE p_m > 200 OR d_m > 1000
), latest AS (
  SELECT * FROM passing QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1
)
SELECT id AS order_id, outlet_name, source, amount, cluster_name, operational_city, rider_id, locality, rider_name,
  allotted_phone, last_updated, scheduled_time AS order_time, allot_time, pickup_time, delivered_time,
  p_m AS seller_to_pickup_distance_m, d_m AS locality_to_delivered_distance_m
FROM latest
