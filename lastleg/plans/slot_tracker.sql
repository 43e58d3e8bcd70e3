-- Chain 85's scheduled orders by India-time delivery slot, assignment and state.
WITH passing AS (
  SELECT o.*, s.outlet_name
  FROM delivery_orders o JOIN outlets s ON s.id = o.seller_id
  WHERE s.chain_id = 85 AND lower(o.awb) LIKE '%scheduled%'
), latest AS (
  SELECT * FROM passing QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1
), j AS (
  SELECT l.*, z.city, z.cluster_name, r.id AS r_id, r.allotted_phone, r.profile.first_name || ' ' || r.profile.last_name AS rider_name,
    CAST(l.scheduled_time + INTERVAL 330 MINUTE AS TIME) AS local_t
  FROM latest l LEFT JOIN riders r ON r.id = l.rider_id LEFT JOIN zones z ON z.id = l.cluster_id
)
SELECT id AS order_id, CAST(scheduled_time AS DATE) AS order_date, scheduled_time, order_time, coid, outlet_name,
  city, cluster_name, '--' AS atl_th, r_id AS rider_id, rider_name, allotted_phone, pickup_flag, delivered_flag,
  last_updated,
  CASE WHEN lower(rider_name) LIKE '%dummy%' OR lower(rider_name) LIKE '%shadow%'
        OR lower(rider_name) LIKE '%big%basket%' THEN 'NO' ELSE 'YES' END AS assigned,
  CASE WHEN local_t BETWEEN TIME '07:00:00' AND TIME '09:29:00' THEN 'S1 (07:00am-09:30am)'
       WHEN local_t BETWEEN TIME '09:30:00' AND TIME '12:00:00' THEN 'S2 (09:30am-12:00pm)'
       WHEN local_t BETWEEN TIME '17:00:00' AND TIME '19:29:00' THEN 'S3 (5:00pm-07:30pm)'
       WHEN local_t BETWEEN TIME '19:30:00' AND TIME '22:00:00' THEN 'S4 (7:30pm-10:00pm)'
       ELSE 'other' END AS slots,
  status, CASE status WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Allotted' WHEN 2 THEN 'Message received'
    WHEN 3 THEN 'Accepted' WHEN 4 THEN 'Collected' WHEN 5 THEN 'Delivered' WHEN 6 THEN 'Rejected By Customer'
    WHEN 7 THEN 'Undelivered' WHEN 8 THEN 'Arrived' WHEN 111 THEN 'Customer initiated delay'
    WHEN 112 THEN 'Customer uncontactable' WHEN 113 THEN 'Order not accepted by customer'
    WHEN 302 THEN 'Cancelled' WHEN 403 THEN 'Rider Deleted Order' WHEN 404 THEN 'No Rider Found'
    WHEN 503 THEN 'Rider Rejected Order' END AS order_status_str,
  CASE WHEN status NOT IN (6, 302) AND pickup_flag <> 0 AND delivered_flag = 0 THEN 'undelivered'
       WHEN status NOT IN (0, 302) AND pickup_flag = 0 THEN 'unpicked'
       WHEN status = 0 THEN 'unassigned' END AS tracker
FROM j
