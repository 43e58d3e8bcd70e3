-- Top five riders per zone by delivered current orders.
-- key: cluster_id, rank
WITH cur AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1), d AS (
  SELECT cluster_id, rider_id, count(*) AS delivered FROM cur
  WHERE status = 5 AND cluster_id IS NOT NULL AND rider_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY delivered DESC, rider_id) AS INTEGER) AS rank
  FROM d
)
SELECT cluster_id, rank, rider_id, delivered FROM r WHERE rank <= 5
