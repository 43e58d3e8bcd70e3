-- key: run_at, chain_id, order_id
WITH runs AS (
  SELECT unnest(generate_series(min(ingested_at)::DATE + INTERVAL 1 DAY, max(ingested_at)::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS run_at
  FROM delivery_orders),
known AS (
  SELECT run_at, id AS order_id, seller_id, status, invoice.final_charge AS charge
  FROM runs JOIN delivery_orders ON ingested_at < run_at
  QUALIFY row_number() OVER (PARTITION BY run_at, id ORDER BY last_updated DESC, change_id DESC) = 1),
owed AS (
  SELECT run_at, order_id, chain_id, charge FROM known JOIN outlets ON outlets.id = seller_id
  WHERE known.status = 5 AND charge IS NOT NULL),
totals AS (
  SELECT r.run_at, p.chain_id, p.order_id, coalesce(charge, 0) AS total
  FROM (SELECT DISTINCT chain_id, order_id FROM owed) p CROSS JOIN runs r
  LEFT JOIN owed o ON o.run_at = r.run_at AND o.order_id = p.order_id AND o.chain_id = p.chain_id),
booked AS (
  SELECT *, total - coalesce(lag(total) OVER (PARTITION BY chain_id, order_id ORDER BY run_at), 0) AS amount FROM totals)
SELECT run_at, chain_id, order_id,
  CASE WHEN row_number() OVER (PARTITION BY chain_id, order_id ORDER BY run_at) = 1 THEN 'charge' ELSE 'correction' END AS kind,
  amount::DECIMAL(13,2) AS amount
FROM booked WHERE amount <> 0
