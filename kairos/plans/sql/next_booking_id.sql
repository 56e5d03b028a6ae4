-- Highest booking id (0 if none) and the next id.
SELECT coalesce(max(id), 0) AS max_id, coalesce(max(id), 0) + 1 AS next_id FROM bookings
