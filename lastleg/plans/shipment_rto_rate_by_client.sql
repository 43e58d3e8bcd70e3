-- Per client: shipments, shipments that went back to the client, and the share.
-- key: client_id
WITH back AS (SELECT DISTINCT delivery_request_id FROM shipment_states WHERE new_state IN (16, 17))
SELECT s.client_id, count(*) AS shipments,
  count(*) FILTER (WHERE s.order_status IN (16, 17) OR b.delivery_request_id IS NOT NULL) AS returned,
  count(*) FILTER (WHERE s.order_status IN (16, 17) OR b.delivery_request_id IS NOT NULL) / count(*) AS rto_rate
FROM shipments s LEFT JOIN back b ON b.delivery_request_id = s.id
GROUP BY s.client_id
