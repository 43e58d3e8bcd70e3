-- Per zone of the city: today's eligible orders, distinct riders and orders per rider (1 dp, half up).
-- key: cluster_id
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), eligible AS (
  SELECT o.* FROM cur o
  JOIN zones z ON z.id = o.cluster_id
  JOIN outlets s ON s.id = o.seller_id
  WHERE o.scheduled_time >= TIMESTAMP '2024-01-30 00:00:00' AND o.scheduled_time < TIMESTAMP '2024-01-31 00:00:00'
    AND z.city = 'NGT' AND lower(z.cluster_name) NOT LIKE '%test%' AND lower(z.cluster_name) NOT LIKE '%hub%'
    AND o.source <> 9 AND s.chain_id <> 85 AND s.outlet_name IS NOT NULL
    AND lower(s.outlet_name) NOT LIKE '%reverse%' AND o.status IN (0, 1, 2, 3, 4, 5, 6, 8)
), load AS (
  SELECT cluster_id, count(*) AS cluster_orders, count(DISTINCT rider_id) AS cluster_riders,
    CAST(round(CAST(count(*) AS DECIMAL(20, 6)) / nullif(count(DISTINCT rider_id), 0), 1) AS DOUBLE) AS cluster_avg
  FROM eligible GROUP BY cluster_id
)
SELECT cluster_id, cluster_orders, cluster_riders, cluster_avg FROM load
