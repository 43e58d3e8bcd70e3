-- key: order_id, position
WITH changes AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY change_id) = 1),
versions AS (SELECT *, lag(status) OVER w AS before, lead(id) OVER w AS newer FROM changes WINDOW w AS (PARTITION BY id ORDER BY last_updated, change_id)),
labels AS (
  SELECT unnest([0, 1, 2, 3, 4, 5, 6, 7, 8, 111, 112, 113, 302, 403, 404, 503]) AS status,
    unnest(['Unassigned', 'Allotted', 'Message received', 'Accepted', 'Collected', 'Delivered', 'Rejected By Customer', 'Undelivered', 'Arrived',
      'Customer initiated delay', 'Customer uncontactable', 'Order not accepted by customer', 'Cancelled', 'Rider Deleted Order',
      'No Rider Found', 'Rider Rejected Order']) AS label
), events AS (
  SELECT id, unnest([order_time, scheduled_time, allot_time, accept_time, fixes.arrival_time, pickup_time, delivered_time]) AS event_time,
    unnest([1, 2, 3, 4, 5, 6, 7]) AS place, 0 AS source,
    unnest(['ordered', 'scheduled', 'allotted', 'accepted', 'arrived', 'picked_up', 'delivered']) AS event, NULL AS detail FROM versions WHERE newer IS NULL
  UNION ALL SELECT id, last_updated, 8, change_id, 'status', coalesce(label, status::VARCHAR) FROM versions LEFT JOIN labels USING (status)
    WHERE status IS DISTINCT FROM before
  UNION ALL SELECT DISTINCT order_id, created, 9, id, 'call', call_to FROM order_calls
  UNION ALL SELECT order_id, timestamp_verified, 10, 0, 'code_verified', NULL FROM code_checks WHERE is_verified = 1
)
SELECT id AS order_id, row_number() OVER (PARTITION BY id ORDER BY event_time, place, source) AS position, event_time, event, detail
FROM events WHERE event_time IS NOT NULL AND id IN (SELECT id FROM delivery_orders)
