-- Per normalised category text and ticket type: raised, closed, mean and longest hours to close.
-- key: category_key, type_ticket
SELECT lower(regexp_replace(trim(category), ' {2,}', ' ', 'g')) AS category_key, type_ticket, count(*) AS tickets,
  count(closed_date) AS closed,
  avg(CASE WHEN closed_date IS NOT NULL THEN (epoch_us(closed_date) - epoch_us(date_raised)) / 3600000000.0 END)
    AS avg_hours_to_close,
  max(CASE WHEN closed_date IS NOT NULL THEN (epoch_us(closed_date) - epoch_us(date_raised)) / 3600000000.0 END)
    AS max_hours_to_close
FROM support_tickets GROUP BY 1, 2
