-- Per scheduled date and payment mode: current orders, total amount and delivered amount.
-- key: order_date, payment_mode
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1)
SELECT CAST(scheduled_time AS DATE) AS order_date, payment_mode, count(*) AS orders,
  CAST(sum(amount) AS DECIMAL(22, 2)) AS amount,
  CAST(coalesce(sum(CASE WHEN status = 5 THEN amount END), 0) AS DECIMAL(22, 2)) AS delivered_amount
FROM cur GROUP BY 1, 2
