-- Per rider: tickets, approved, pending, revoked, and the approved amount.
-- key: rider_id
SELECT rider_id, count(*) AS tickets, count(*) FILTER (WHERE status = 2) AS approved,
  count(*) FILTER (WHERE status = 1) AS pending, count(*) FILTER (WHERE status IN (3, 4)) AS revoked,
  CAST(coalesce(sum(CASE WHEN status = 2 THEN amount END), 0) AS DECIMAL(22, 2)) AS approved_amount
FROM support_tickets WHERE rider_id IS NOT NULL GROUP BY rider_id
