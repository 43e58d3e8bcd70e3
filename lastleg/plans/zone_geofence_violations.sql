-- Per rider and day: valid fixes, those over 10 km from the rider's zone centre, and the farthest.
-- key: rider_id, day
WITH vp AS (
  SELECT DISTINCT * FROM rider_pings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), d AS (
  SELECT vp.rider_id, CAST(vp.update_timestamp AS DATE) AS day, r.cluster_id,
    (2 * 6371000 * asin(sqrt(CASE WHEN pow(sin(radians(CAST(vp.latitude AS DOUBLE) - CAST(z.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(z.latitude AS DOUBLE))) * cos(radians(CAST(vp.latitude AS DOUBLE))) * pow(sin(radians(CAST(vp.longitude AS DOUBLE) - CAST(z.longitude AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(vp.latitude AS DOUBLE) - CAST(z.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(z.latitude AS DOUBLE))) * cos(radians(CAST(vp.latitude AS DOUBLE))) * pow(sin(radians(CAST(vp.longitude AS DOUBLE) - CAST(z.longitude AS DOUBLE)) / 2), 2) END))) AS dist
  FROM vp JOIN riders r ON r.id = vp.rider_id JOIN zones z ON z.id = r.cluster_id
  WHERE z.latitude IS NOT NULL AND z.longitude IS NOT NULL
)
SELECT rider_id, day, cluster_id, count(*) AS pings, count(*) FILTER (WHERE dist > 10000) AS outside,
  max(dist) AS max_distance_m
FROM d GROUP BY rider_id, day, cluster_id
