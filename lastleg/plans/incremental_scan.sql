-- Rows of the change log committed after the cursor, each with the next cursor.
SELECT id, change_id, last_updated, status,
  greatest(TIMESTAMP '2024-01-30 17:55:00',
           coalesce((SELECT max(last_updated) FROM delivery_orders WHERE last_updated > TIMESTAMP '2024-01-30 17:55:00'),
                    TIMESTAMP '2024-01-30 17:55:00')) AS next_cursor
FROM delivery_orders WHERE last_updated > TIMESTAMP '2024-01-30 17:55:00'
