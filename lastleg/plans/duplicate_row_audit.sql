-- Per log table: rows, distinct keys, surplus copies and keys whose copies differ.
-- key: table_name
SELECT 'delivery_orders' AS table_name, count(*) AS total_rows, count(DISTINCT change_id) AS distinct_keys,
  count(*) - count(DISTINCT change_id) AS surplus_rows,
  (SELECT count(*) FROM (SELECT change_id FROM (SELECT DISTINCT * FROM delivery_orders) GROUP BY change_id HAVING count(*) > 1))
    AS conflicting_keys
FROM delivery_orders
UNION ALL
SELECT 'order_calls' AS table_name, count(*) AS total_rows, count(DISTINCT id) AS distinct_keys,
  count(*) - count(DISTINCT id) AS surplus_rows,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM order_calls) GROUP BY id HAVING count(*) > 1))
    AS conflicting_keys
FROM order_calls
UNION ALL
SELECT 'rider_pings' AS table_name, count(*) AS total_rows, count(DISTINCT id) AS distinct_keys,
  count(*) - count(DISTINCT id) AS surplus_rows,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM rider_pings) GROUP BY id HAVING count(*) > 1))
    AS conflicting_keys
FROM rider_pings
UNION ALL
SELECT 'shipment_states' AS table_name, count(*) AS total_rows, count(DISTINCT id) AS distinct_keys,
  count(*) - count(DISTINCT id) AS surplus_rows,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM shipment_states) GROUP BY id HAVING count(*) > 1))
    AS conflicting_keys
FROM shipment_states
