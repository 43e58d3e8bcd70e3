-- The ten outlets with the most pickup SLA misses among current orders.
-- key: rank
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), m AS (
  SELECT o.seller_id, s.chain_id, count(*) AS orders,
    count(*) FILTER (WHERE o.pickup_time IS NULL
                        OR ((epoch_us(o.pickup_time) - epoch_us(o.order_time)) / 60000000.0) >= coalesce(s.pickup_sla, 15)) AS misses
  FROM cur o JOIN outlets s ON s.id = o.seller_id GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY misses DESC, seller_id) AS INTEGER) AS rank FROM m
)
SELECT rank, seller_id, chain_id, orders, misses, misses / orders AS miss_rate FROM r WHERE rank <= 10
