-- Per joining month: riders, those that pinged, those that delivered, and the active share.
-- key: join_month
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), pg AS (SELECT DISTINCT rider_id FROM rider_pings),
dv AS (SELECT DISTINCT rider_id FROM cur WHERE status = 5 AND rider_id IS NOT NULL)
SELECT CAST(date_trunc('month', r.date_of_join) AS DATE) AS join_month, count(*) AS riders,
  count(pg.rider_id) AS pinging, count(dv.rider_id) AS delivering,
  count(*) FILTER (WHERE pg.rider_id IS NOT NULL OR dv.rider_id IS NOT NULL) / count(*) AS active_share
FROM riders r LEFT JOIN pg ON pg.rider_id = r.id LEFT JOIN dv ON dv.rider_id = r.id
GROUP BY 1
