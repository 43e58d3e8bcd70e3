-- key: hour, cluster_id
WITH changes AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY change_id) = 1),
versions AS (SELECT *, lead(last_updated) OVER (PARTITION BY id ORDER BY last_updated, change_id) AS until FROM changes),
hours AS (SELECT unnest(generate_series((SELECT date_trunc('hour', min(last_updated)) FROM changes), TIMESTAMP '2024-01-30 18:00:00', INTERVAL 1 HOUR)) AS hour)
SELECT hour, cluster_id, count(*) AS open_orders, count(*) FILTER (status = 0) AS unassigned,
  count(*) FILTER (status = 4) AS collected, min(scheduled_time) AS oldest_scheduled
FROM hours JOIN versions ON last_updated <= hour AND (until IS NULL OR until > hour)
WHERE status IN (0, 1, 2, 3, 4, 8)
GROUP BY ALL
