-- Wide live order view: latest version with a known rider and a non-test zone, and the rider's fresh ping.
WITH passing AS (
  SELECT o.*, z.cluster_name, z.city AS z_city
  FROM delivery_orders o
  JOIN riders r ON r.id = o.rider_id
  JOIN zones z ON z.id = o.cluster_id
  WHERE lower(z.cluster_name) NOT LIKE '%test%'
), latest AS (
  SELECT * FROM passing QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1
), fresh AS (
  SELECT rider_id, update_timestamp, CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS loc
  FROM rider_pings
  WHERE update_timestamp >= TIMESTAMP '2024-01-30 18:00:00' - INTERVAL 15 MINUTE
  QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY update_timestamp DESC, id DESC) = 1
)
SELECT l.id AS order_id, l.status AS order_status, CASE l.status WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Allotted' WHEN 2 THEN 'Message received'
    WHEN 3 THEN 'Accepted' WHEN 4 THEN 'Collected' WHEN 5 THEN 'Delivered' WHEN 6 THEN 'Rejected By Customer'
    WHEN 7 THEN 'Undelivered' WHEN 8 THEN 'Arrived' WHEN 111 THEN 'Customer initiated delay'
    WHEN 112 THEN 'Customer uncontactable' WHEN 113 THEN 'Order not accepted by customer'
    WHEN 302 THEN 'Cancelled' WHEN 403 THEN 'Rider Deleted Order' WHEN 404 THEN 'No Rider Found'
    WHEN 503 THEN 'Rider Rejected Order' END AS order_status_str,
  l.payment_mode, CASE l.payment_mode WHEN 0 THEN 'Online' WHEN 1 THEN 'Cash' WHEN 2 THEN 'Card' END AS payment_mode_str,
  l.issue, CASE l.issue WHEN 0 THEN '-' WHEN 1 THEN 'Rider_not_reachable' WHEN 2 THEN 'Rider_delayed'
    WHEN 3 THEN 'Rider_not_groomed_properly' WHEN 4 THEN 'Rider_not_carrying_float_money'
    WHEN 5 THEN 'Rider_Misbehaved' WHEN 6 THEN 'Delivery_delayed_by_rider' WHEN 7 THEN 'Rider_not_reached'
    WHEN 8 THEN 'Not_delivered' WHEN 9 THEN 'Rider_not_assigned' WHEN 10 THEN 'Rider_not_carrying_bag' END AS issue_str,
  l.cancel_reason, CASE l.cancel_reason WHEN -1 THEN 'No reason specified' WHEN 0 THEN 'Order Cancelled by Consumer'
    WHEN 1 THEN 'No Rider Assigned' WHEN 2 THEN 'Rider late for pickup' WHEN 3 THEN 'Double Order Punched'
    WHEN 4 THEN 'Other Reasons' END AS cancel_reason_str,
  l.source, CASE l.source WHEN 0 THEN 'seller' WHEN 1 THEN 'manager_new' WHEN 2 THEN 'manager_old'
    WHEN 3 THEN 'bulk_upload' WHEN 4 THEN 'API' WHEN 5 THEN 'OneClick' WHEN 6 THEN 'RequestRider'
    WHEN 7 THEN 'PickupDrop' WHEN 8 THEN 'PickupDropApis' WHEN 9 THEN 'ecom' WHEN 10 THEN 'Scheduled_later' END AS source_str,
  l.amount, l.locality, l.coid, CAST(l.order_time AS DATE) AS order_date, l.order_time, l.scheduled_time,
  l.allot_time, l.accept_time, l.pickup_time, l.delivered_time, l.last_updated, l.accepted_flag, l.pickup_flag,
  l.delivered_flag, l.seller_id, s.outlet_name, s.status AS seller_status,
  CASE s.status WHEN 0 THEN 'Inactive' WHEN 1 THEN 'Active' END AS seller_status_str,
  s.outlet_status, CASE s.outlet_status WHEN 0 THEN 'pending' WHEN 1 THEN 'approved' WHEN 2 THEN 'rejected' END
    AS outlet_status_str,
  s.category AS seller_category, s.chain_id, s.chain_name, l.cluster_id, l.cluster_name, l.z_city AS seller_city,
  l.rider_id, r.profile_id AS rider_profile_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.allotted_phone AS rider_allotted_phone,
  r.status AS rider_status, CASE r.status WHEN 0 THEN 'Inactive' WHEN 1 THEN 'Active' END AS rider_status_str,
  r.rider_status AS rider_state,
  CASE r.rider_status WHEN 0 THEN 'returning free' WHEN 1 THEN 'received message' WHEN 2 THEN 'out for pickup'
    WHEN 3 THEN 'out for delivery' END AS rider_state_str,
  CAST(l.fixes.pickup_lat AS VARCHAR) || ',' || CAST(l.fixes.pickup_long AS VARCHAR) AS rider_pickup_location,
  CAST(l.fixes.delivered_lat AS VARCHAR) || ',' || CAST(l.fixes.delivered_lng AS VARCHAR) AS rider_delivered_location,
  CAST(l.fixes.arrival_lat AS VARCHAR) || ',' || CAST(l.fixes.arrival_lng AS VARCHAR) AS rider_arrival_location,
  CAST(l.fixes.acceptance_lat AS VARCHAR) || ',' || CAST(l.fixes.acceptance_long AS VARCHAR) AS rider_accept_location,
  l.fixes.arrival_time AS rider_arrival_time, l.invoice.final_charge AS final_charge,
  l.invoice.distance AS invoice_distance, f.update_timestamp AS ld_update_timestamp, f.loc AS rider_location
FROM latest l
JOIN riders r ON r.id = l.rider_id
LEFT JOIN outlets s ON s.id = l.seller_id
LEFT JOIN fresh f ON f.rider_id = l.rider_id
