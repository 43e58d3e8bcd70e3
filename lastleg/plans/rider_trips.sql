-- key: rider_id, trip_start
WITH current AS (SELECT * FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC, change_id DESC) = 1),
orders AS (SELECT id, rider_id, seller_id, pickup_time, delivered_time, latitude::DOUBLE AS lat, longitude::DOUBLE AS lng FROM current
  WHERE status = 5 AND rider_id IS NOT NULL AND pickup_time < delivered_time),
marked AS (SELECT *, coalesce(pickup_time > max(delivered_time) OVER (PARTITION BY rider_id ORDER BY pickup_time, id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS opens FROM orders),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY rider_id ORDER BY pickup_time, id) AS trip FROM marked),
together AS (SELECT a.id, count(*) AS held FROM orders a JOIN orders b
  ON a.rider_id = b.rider_id AND b.pickup_time <= a.pickup_time AND b.delivered_time > a.pickup_time GROUP BY a.id),
trips AS (
  SELECT rider_id, trip, min(pickup_time) AS trip_start, max(delivered_time) AS trip_end, list(id ORDER BY delivered_time, id) AS order_ids, max(held) AS most_together
  FROM numbered JOIN together USING (id) GROUP BY ALL
), stops AS (
  SELECT rider_id, trip, n.id, 0 AS place, pickup_time AS moment, address_lat::DOUBLE AS lat, address_lng::DOUBLE AS lng FROM numbered n JOIN outlets s ON s.id = seller_id
  UNION ALL SELECT rider_id, trip, id, 1, delivered_time, lat, lng FROM numbered
), steps AS (SELECT *, lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0 FROM stops WHERE lat IS NOT NULL AND lng IS NOT NULL
  WINDOW w AS (PARTITION BY rider_id, trip ORDER BY moment, place, id)),
ways AS (SELECT rider_id, trip, sum(2 * 6371 * asin((sqrt(pow(sin(radians(lat - lat0) / 2), 2)
  + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lng - lng0) / 2), 2))))) AS km FROM steps GROUP BY ALL)
SELECT rider_id, trip_start, trip_end, order_ids, most_together, km AS route_km FROM trips LEFT JOIN ways USING (rider_id, trip)
