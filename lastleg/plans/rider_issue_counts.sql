-- Per zone and issue code (issues only): current orders and distinct riders.
-- key: cluster_id, issue
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT cluster_id, issue, CASE issue WHEN 0 THEN '-' WHEN 1 THEN 'Rider_not_reachable' WHEN 2 THEN 'Rider_delayed'
    WHEN 3 THEN 'Rider_not_groomed_properly' WHEN 4 THEN 'Rider_not_carrying_float_money'
    WHEN 5 THEN 'Rider_Misbehaved' WHEN 6 THEN 'Delivery_delayed_by_rider' WHEN 7 THEN 'Rider_not_reached'
    WHEN 8 THEN 'Not_delivered' WHEN 9 THEN 'Rider_not_assigned' WHEN 10 THEN 'Rider_not_carrying_bag' END AS issue_str, count(*) AS orders,
  count(DISTINCT rider_id) AS riders
FROM cur WHERE issue IS NOT NULL AND issue <> 0 GROUP BY 1, 2
