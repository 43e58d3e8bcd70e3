-- Every current order's codes with their labels.
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT id AS order_id, status, CASE status WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Allotted' WHEN 2 THEN 'Message received'
    WHEN 3 THEN 'Accepted' WHEN 4 THEN 'Collected' WHEN 5 THEN 'Delivered' WHEN 6 THEN 'Rejected By Customer'
    WHEN 7 THEN 'Undelivered' WHEN 8 THEN 'Arrived' WHEN 111 THEN 'Customer initiated delay'
    WHEN 112 THEN 'Customer uncontactable' WHEN 113 THEN 'Order not accepted by customer'
    WHEN 302 THEN 'Cancelled' WHEN 403 THEN 'Rider Deleted Order' WHEN 404 THEN 'No Rider Found'
    WHEN 503 THEN 'Rider Rejected Order' END AS status_str,
  CASE payment_mode WHEN 0 THEN 'Online' WHEN 1 THEN 'Cash' WHEN 2 THEN 'Card' END AS payment_mode_str, CASE issue WHEN 0 THEN '-' WHEN 1 THEN 'Rider_not_reachable' WHEN 2 THEN 'Rider_delayed'
    WHEN 3 THEN 'Rider_not_groomed_properly' WHEN 4 THEN 'Rider_not_carrying_float_money'
    WHEN 5 THEN 'Rider_Misbehaved' WHEN 6 THEN 'Delivery_delayed_by_rider' WHEN 7 THEN 'Rider_not_reached'
    WHEN 8 THEN 'Not_delivered' WHEN 9 THEN 'Rider_not_assigned' WHEN 10 THEN 'Rider_not_carrying_bag' END AS issue_str,
  CASE cancel_reason WHEN -1 THEN 'No reason specified' WHEN 0 THEN 'Order Cancelled by Consumer'
    WHEN 1 THEN 'No Rider Assigned' WHEN 2 THEN 'Rider late for pickup' WHEN 3 THEN 'Double Order Punched'
    WHEN 4 THEN 'Other Reasons' END AS cancel_reason_str, CASE source WHEN 0 THEN 'seller' WHEN 1 THEN 'manager_new' WHEN 2 THEN 'manager_old'
    WHEN 3 THEN 'bulk_upload' WHEN 4 THEN 'API' WHEN 5 THEN 'OneClick' WHEN 6 THEN 'RequestRider'
    WHEN 7 THEN 'PickupDrop' WHEN 8 THEN 'PickupDropApis' WHEN 9 THEN 'ecom' WHEN 10 THEN 'Scheduled_later' END AS source_str
FROM cur
