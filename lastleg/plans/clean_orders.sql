-- Today's orders with whole minutes from scheduling to each stage and plausibility flags.
WITH passing AS (
  SELECT o.*, s.outlet_name, z.city, z.operational_city, z.cluster_name, r.allotted_phone,
         r.profile.first_name || ' ' || r.profile.last_name AS rider_name
  FROM delivery_orders o
  JOIN outlets s ON s.id = o.seller_id
  JOIN zones z ON z.id = o.cluster_id
  JOIN riders r ON r.id = o.rider_id
  WHERE r.profile IS NOT NULL
    AND o.scheduled_time >= TIMESTAMP '2024-01-30 00:00:00' AND o.scheduled_time < TIMESTAMP '2024-01-31 00:00:00'
    AND o.status < 10 AND o.source <> 9
    AND s.chain_id NOT IN (85, 1662, 1717)
    AND lower(z.cluster_name) NOT LIKE '%test%' AND lower(z.cluster_name) NOT LIKE '%hub%'
    AND lower(z.cluster_name) NOT LIKE '%quikmart%'
), latest AS (
  SELECT * FROM passing QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1
), d AS (
  SELECT *,
    CAST(trunc((epoch_us(allot_time) - epoch_us(scheduled_time)) / 60000000.0) AS BIGINT) AS allotduration,
    CAST(trunc((epoch_us(accept_time) - epoch_us(scheduled_time)) / 60000000.0) AS BIGINT) AS acceptduration,
    CAST(trunc((epoch_us(pickup_time) - epoch_us(scheduled_time)) / 60000000.0) AS BIGINT) AS pickupduration,
    CAST(trunc((epoch_us(delivered_time) - epoch_us(scheduled_time)) / 60000000.0) AS BIGINT) AS deliveredduration
  FROM latest
)
SELECT id AS order_id, status, source, seller_id, outlet_name, city, operational_city, cluster_id, cluster_name,
  CAST(scheduled_time AS DATE) AS order_date, dayname(scheduled_time) AS day, rider_id, rider_name, allotted_phone,
  house_number || locality AS address, amount, scheduled_time, allot_time, accept_time, pickup_time,
  delivered_time, last_updated, allotduration, acceptduration, pickupduration, deliveredduration,
  CASE WHEN allotduration BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS allotclean,
  CASE WHEN acceptduration BETWEEN 0 AND 30 THEN 1 ELSE 0 END AS acceptclean,
  CASE WHEN pickupduration BETWEEN 3 AND 50 THEN 1 ELSE 0 END AS pickupclean,
  CASE WHEN deliveredduration BETWEEN 10 AND 90 THEN 1 ELSE 0 END AS deliveredclean,
  CASE WHEN allotduration BETWEEN 0 AND 30 AND acceptduration BETWEEN 0 AND 30
        AND pickupduration BETWEEN 3 AND 50 AND deliveredduration BETWEEN 10 AND 90 THEN 1 ELSE 0 END AS cleanorders
FROM d
