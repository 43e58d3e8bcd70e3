-- Tickets closed after midnight seven days before the clock's date, decoded and named.
-- key: ticket_id
SELECT k.id AS ticket_id, k.date_raised, k.date_raised AS order_date, k.status,
  CASE k.status WHEN 1 THEN 'Pending' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Revoked' WHEN 4 THEN 'SuperRevoked' END
    AS status_str,
  k.approved_date, k.type_ticket, CASE k.type_ticket WHEN 1 THEN 'Rider' WHEN 2 THEN 'Seller' END AS type_ticket_str,
  k.flag, CASE k.flag WHEN 1 THEN 'Unresolved' WHEN 2 THEN 'Resolved' WHEN 3 THEN 'Closed' END AS flag_str,
  k.closed_date, CASE k.expired WHEN 1 THEN 'yes' WHEN 2 THEN 'No' END AS expired,
  k.rider_id, r.profile.first_name || ' ' || r.profile.last_name AS rider_name, k.seller_id, s.outlet_name, k.amount, k.cluster_id, z.cluster_name, z.city,
  k.category_id, k.category AS description
FROM support_tickets k
LEFT JOIN zones z ON z.id = k.cluster_id
LEFT JOIN outlets s ON s.id = k.seller_id
LEFT JOIN riders r ON r.id = k.rider_id
WHERE k.closed_date > TIMESTAMP '2024-01-23 00:00:00'
