-- One row per shipment in the state log with the latest time of each of the twenty known states.
-- key: delivery_request_id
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
