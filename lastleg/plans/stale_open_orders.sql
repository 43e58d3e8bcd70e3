-- Open current orders whose last change is more than 30 minutes before the clock.
-- key: order_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT id AS order_id, status, CASE status WHEN 0 THEN 'Unassigned' WHEN 1 THEN 'Allotted' WHEN 2 THEN 'Message received'
    WHEN 3 THEN 'Accepted' WHEN 4 THEN 'Collected' WHEN 5 THEN 'Delivered' WHEN 6 THEN 'Rejected By Customer'
    WHEN 7 THEN 'Undelivered' WHEN 8 THEN 'Arrived' WHEN 111 THEN 'Customer initiated delay'
    WHEN 112 THEN 'Customer uncontactable' WHEN 113 THEN 'Order not accepted by customer'
    WHEN 302 THEN 'Cancelled' WHEN 403 THEN 'Rider Deleted Order' WHEN 404 THEN 'No Rider Found'
    WHEN 503 THEN 'Rider Rejected Order' END AS status_str, cluster_id, rider_id, seller_id,
  scheduled_time, last_updated, ((epoch_us(TIMESTAMP '2024-01-30 18:00:00') - epoch_us(last_updated)) / 60000000.0) AS minutes_since_change
FROM cur
WHERE status IN (0, 1, 2, 3, 4, 8) AND last_updated < TIMESTAMP '2024-01-30 18:00:00' - INTERVAL 30 MINUTE
