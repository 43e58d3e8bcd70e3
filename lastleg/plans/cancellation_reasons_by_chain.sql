-- Cancelled current orders per chain and reason with the reason's share of the chain's cancellations.
-- key: chain_id, cancel_reason
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), c AS (
  SELECT s.chain_id, o.cancel_reason, count(*) AS cancelled
  FROM cur o JOIN outlets s ON s.id = o.seller_id WHERE o.status = 302 GROUP BY 1, 2
)
SELECT chain_id, cancel_reason, CASE cancel_reason WHEN -1 THEN 'No reason specified' WHEN 0 THEN 'Order Cancelled by Consumer'
    WHEN 1 THEN 'No Rider Assigned' WHEN 2 THEN 'Rider late for pickup' WHEN 3 THEN 'Double Order Punched'
    WHEN 4 THEN 'Other Reasons' END AS reason_str, cancelled,
  cancelled / sum(cancelled) OVER (PARTITION BY chain_id) AS share
FROM c
