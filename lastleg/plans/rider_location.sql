-- Each pinging rider's newest position, enriched only when rider, profile, zone and a session all exist.
-- key: rider_id
WITH ls AS (
  SELECT a.rider_id, a.in_time, a.out_time, CASE WHEN l.out_time IS NULL THEN 1 ELSE 0 END AS ridersession
  FROM (SELECT rider_id, max(in_time) AS in_time, max(out_time) AS out_time FROM duty_sessions GROUP BY rider_id) a
  JOIN (SELECT * FROM duty_sessions
        QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY in_time DESC, id DESC) = 1) l
    ON l.rider_id = a.rider_id
), pos AS (
  SELECT * FROM (SELECT DISTINCT * FROM rider_pings)
  QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY update_timestamp DESC, id DESC) = 1
), e AS (
  SELECT r.id AS e_id, z.id AS cluster_id, z.cluster_name, z.city, z.fk_city_id, r.allotted_phone, r.status,
    r.version, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, ls.in_time, ls.out_time, ls.ridersession
  FROM riders r JOIN zones z ON z.id = r.cluster_id JOIN ls ON ls.rider_id = r.id
  WHERE r.profile IS NOT NULL
)
SELECT pos.rider_id, pos.update_timestamp, pos.latitude, pos.longitude,
  CAST(pos.latitude AS VARCHAR) || ',' || CAST(pos.longitude AS VARCHAR) AS rider_location, e.cluster_id, e.cluster_name, e.city, e.fk_city_id,
  e.allotted_phone, e.status, e.version, e.rider_name, e.in_time, e.out_time, e.ridersession
FROM pos LEFT JOIN e ON e.e_id = pos.rider_id
