-- Per outlet with an address: pickups, mean and largest distance of pickup fixes, and the share over 200 m.
-- key: seller_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), d AS (
  SELECT o.seller_id, (2 * 6371000 * asin(sqrt(CASE WHEN pow(sin(radians(CAST(o.fixes.pickup_lat AS DOUBLE) - CAST(s.address_lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(s.address_lat AS DOUBLE))) * cos(radians(CAST(o.fixes.pickup_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.pickup_long AS DOUBLE) - CAST(s.address_lng AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(o.fixes.pickup_lat AS DOUBLE) - CAST(s.address_lat AS DOUBLE)) / 2), 2) + cos(radians(CAST(s.address_lat AS DOUBLE))) * cos(radians(CAST(o.fixes.pickup_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.pickup_long AS DOUBLE) - CAST(s.address_lng AS DOUBLE)) / 2), 2) END))) AS dist
  FROM cur o JOIN outlets s ON s.id = o.seller_id
  WHERE s.address_lat IS NOT NULL AND s.address_lng IS NOT NULL AND o.fixes.pickup_lat IS NOT NULL
    AND o.fixes.pickup_long IS NOT NULL AND o.fixes.pickup_lat NOT IN (0, 28.47)
)
SELECT seller_id, count(*) AS pickups, avg(dist) AS avg_distance_m, max(dist) AS max_distance_m,
  count(*) FILTER (WHERE dist > 200) / count(*) AS far_share
FROM d GROUP BY seller_id
