-- Changes that arrived after an already-arrived change of the same order with a later commit time.
-- key: change_id
WITH ch AS (SELECT DISTINCT * FROM delivery_orders), s AS (
  SELECT change_id, id, last_updated, ingested_at,
    max(last_updated) OVER (PARTITION BY id ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS newest_before
  FROM ch
)
SELECT change_id, id AS order_id, last_updated, ingested_at, CAST(trunc((epoch_us(newest_before) - epoch_us(last_updated)) / 1000000.0) AS BIGINT) AS lag_seconds,
  CAST(trunc((epoch_us(ingested_at) - epoch_us(last_updated)) / 1000000.0) AS BIGINT) AS arrival_delay_seconds
FROM s WHERE newest_before > last_updated
