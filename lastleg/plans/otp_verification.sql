-- Delivery-code checks with their order's current version, distances and stage minutes at the clock.
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT c.order_id, s.outlet_name, o.amount, o.status, o.source, s.chain_id, c.receiver_mobile,
  CASE WHEN c.is_sms_sent = 1 THEN 'YES' ELSE 'NO' END AS sms_sent,
  CASE WHEN c.is_verified = 1 THEN 'YES' ELSE 'NO' END AS is_verified_str,
  c.otp, c.attempts_total, c.attempts_resend, o.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, r.allotted_phone,
  r.profile.personal_phone AS personal_phone, c.is_verified, c.acknowledgement_recvd, o.cluster_id, z.cluster_name,
  o.scheduled_time, o.allot_time, o.accept_time, o.pickup_time, o.delivered_time,
  c.timestamp_verified AS verified_time, c.timestamp_updated, r.version AS app_version,
  round((2 * 6371000 * asin(sqrt((CASE WHEN pow(sin(radians(CAST(o.fixes.delivered_lat AS DOUBLE) - CAST(c.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(c.latitude AS DOUBLE))) * cos(radians(CAST(o.fixes.delivered_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.delivered_lng AS DOUBLE) - CAST(c.longitude AS DOUBLE)) / 2), 2) > 1.0 THEN 1.0 ELSE pow(sin(radians(CAST(o.fixes.delivered_lat AS DOUBLE) - CAST(c.latitude AS DOUBLE)) / 2), 2) + cos(radians(CAST(c.latitude AS DOUBLE))) * cos(radians(CAST(o.fixes.delivered_lat AS DOUBLE))) * pow(sin(radians(CAST(o.fixes.delivered_lng AS DOUBLE) - CAST(c.longitude AS DOUBLE)) / 2), 2) END)))), 2) AS del_vrfy_dist_m,
  CAST(round(trunc((epoch_us(TIMESTAMP '2024-01-30 18:00:00') - epoch_us(o.scheduled_time)) / 1000000.0) / 60.0) AS BIGINT) AS time_past_scheduling,
  CAST(round(trunc((epoch_us(o.allot_time) - epoch_us(o.scheduled_time)) / 1000000.0) / 60.0) AS BIGINT) AS time_to_allot,
  CAST(round(trunc((epoch_us(o.accept_time) - epoch_us(o.allot_time)) / 1000000.0) / 60.0) AS BIGINT) AS time_to_accept,
  CAST(round(trunc((epoch_us(o.pickup_time) - epoch_us(o.scheduled_time)) / 1000000.0) / 60.0) AS BIGINT) AS time_to_pickup,
  CAST(round(trunc((epoch_us(TIMESTAMP '2024-01-30 18:00:00') - epoch_us(o.scheduled_time)) / 1000000.0) / 60.0) AS BIGINT) AS time_to_verify,
  CAST(round(trunc((epoch_us(o.delivered_time) - epoch_us(o.scheduled_time)) / 1000000.0) / 60.0) AS BIGINT) AS time_to_deliver
FROM code_checks c
JOIN cur o ON o.id = c.order_id
JOIN outlets s ON s.id = o.seller_id
JOIN riders r ON r.id = o.rider_id
JOIN zones z ON z.id = o.cluster_id
WHERE o.fixes IS NOT NULL AND r.profile IS NOT NULL
