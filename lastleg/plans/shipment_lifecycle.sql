-- Assigned shipments with decoded state and the latest time each state was entered.
-- key: delivery_request_id
WITH p AS (
  SELECT delivery_request_id,
  max(CASE WHEN new_state = 0 THEN action_time END) AS at_new,
  max(CASE WHEN new_state = 1 THEN action_time END) AS at_to_be_assigned,
  max(CASE WHEN new_state = 2 THEN action_time END) AS at_assigned,
  max(CASE WHEN new_state = 3 THEN action_time END) AS at_out_for_delivery,
  max(CASE WHEN new_state = 4 THEN action_time END) AS at_delivered,
  max(CASE WHEN new_state = 5 THEN action_time END) AS at_to_be_returned,
  max(CASE WHEN new_state = 6 THEN action_time END) AS at_closed,
  max(CASE WHEN new_state = 7 THEN action_time END) AS at_assigned_to_cluster,
  max(CASE WHEN new_state = 8 THEN action_time END) AS at_lost,
  max(CASE WHEN new_state = 9 THEN action_time END) AS at_received_at_dc,
  max(CASE WHEN new_state = 10 THEN action_time END) AS at_scheduled,
  max(CASE WHEN new_state = 11 THEN action_time END) AS at_cid,
  max(CASE WHEN new_state = 12 THEN action_time END) AS at_cancelled,
  max(CASE WHEN new_state = 13 THEN action_time END) AS at_not_contactable,
  max(CASE WHEN new_state = 14 THEN action_time END) AS at_not_attempted,
  max(CASE WHEN new_state = 15 THEN action_time END) AS at_received_at_hub,
  max(CASE WHEN new_state = 16 THEN action_time END) AS at_returned_to_client,
  max(CASE WHEN new_state = 17 THEN action_time END) AS at_rto,
  max(CASE WHEN new_state = 18 THEN action_time END) AS at_rtd,
  max(CASE WHEN new_state = 19 THEN action_time END) AS at_ndr_del
  FROM shipment_states GROUP BY delivery_request_id
)
SELECT s.id AS delivery_request_id, s.client_order_id, s.awb_number, s.customer_city, s.customer_state,
  s.cluster_id, s.order_date, s.scheduled_date, s.order_status, CASE s.order_status WHEN 0 THEN 'NEW' WHEN 1 THEN 'TO_BE_ASSIGNED' WHEN 2 THEN 'ASSIGNED' WHEN 3 THEN 'OUT_FOR_DELIVERY' WHEN 4 THEN 'DELIVERED' WHEN 5 THEN 'TO_BE_RETURNED' WHEN 6 THEN 'CLOSED' WHEN 7 THEN 'ASSIGNED_TO_CLUSTER' WHEN 8 THEN 'LOST' WHEN 9 THEN 'RECEIVED_AT_DC' WHEN 10 THEN 'SCHEDULED' WHEN 11 THEN 'CID' WHEN 12 THEN 'CANCELLED' WHEN 13 THEN 'NOT_CONTACTABLE' WHEN 14 THEN 'NOT_ATTEMPTED' WHEN 15 THEN 'RECEIVED_AT_HUB' WHEN 16 THEN 'RETURNED_TO_CLIENT' WHEN 17 THEN 'RTO' WHEN 18 THEN 'RTD' WHEN 19 THEN 'NDR_DEL' END AS order_status_str,
  s.order_source, CASE s.order_source WHEN 0 THEN 'ecom' WHEN 1 THEN 'API' END AS order_source_str,
  s.creation_date, s.last_updated, s.client_id, s.dispatch_center, s.rider_id, s.runsheet_id, s.hub_name,
  s.dispatch_center_name, p.at_new, p.at_to_be_assigned, p.at_assigned, p.at_out_for_delivery, p.at_delivered, p.at_to_be_returned, p.at_closed, p.at_assigned_to_cluster, p.at_lost, p.at_received_at_dc, p.at_scheduled, p.at_cid, p.at_cancelled, p.at_not_contactable, p.at_not_attempted, p.at_received_at_hub, p.at_returned_to_client, p.at_rto, p.at_rtd, p.at_ndr_del
FROM shipments s LEFT JOIN p ON p.delivery_request_id = s.id
WHERE s.hub_id IS NOT NULL AND s.rider_id IS NOT NULL AND s.dispatch_center IS NOT NULL
