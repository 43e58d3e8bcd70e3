-- Per order with calls: calls to the rider, to the seller, and the last call time.
-- key: order_id
SELECT order_id, count(*) FILTER (WHERE lower(trim(call_to)) = 'rider') AS rider_calls,
  count(*) FILTER (WHERE lower(trim(call_to)) = 'seller') AS seller_calls, max(created) AS last_called_at
FROM (SELECT DISTINCT * FROM order_calls) GROUP BY order_id
