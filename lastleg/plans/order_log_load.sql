-- key: change_id
WITH changes AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY change_id) = 1)
SELECT change_id, id AS order_id, scheduled_time::DATE AS order_date, nullif(concat_ws(',',
  CASE WHEN seller_id NOT IN (SELECT id FROM outlets) THEN 'unknown_outlet' END,
  CASE WHEN rider_id NOT IN (SELECT id FROM riders) THEN 'unknown_rider' END,
  CASE WHEN cluster_id NOT IN (SELECT id FROM zones) THEN 'unknown_zone' END,
  CASE WHEN NOT (status BETWEEN 0 AND 8 OR status BETWEEN 111 AND 113 OR status IN (302, 403, 404, 503)) THEN 'unknown_status' END,
  CASE WHEN (pickup_flag <> 0) <> (pickup_time IS NOT NULL) THEN 'pickup_mismatch' END,
  CASE WHEN (delivered_flag <> 0) <> (delivered_time IS NOT NULL) THEN 'delivery_mismatch' END), '') AS reasons
FROM changes
