-- Per zone and scheduled date: code checks, SMS sent, verified and the verified rate.
-- key: cluster_id, order_date
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT o.cluster_id, CAST(o.scheduled_time AS DATE) AS order_date, count(*) AS checks,
  count(*) FILTER (WHERE c.is_sms_sent = 1) AS sms_sent, count(*) FILTER (WHERE c.is_verified = 1) AS verified,
  count(*) FILTER (WHERE c.is_verified = 1) / count(*) AS verified_rate
FROM code_checks c JOIN cur o ON o.id = c.order_id GROUP BY 1, 2
