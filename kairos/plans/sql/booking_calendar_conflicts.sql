-- Bookings overlapping a calendar entry of either player.
WITH v AS (
  SELECT id, player1, player2, CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(start_time AS TIMESTAMP) END AS s, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS e FROM bookings
), p AS (
  SELECT id, s, e, unnest(list_distinct([player1, player2])) AS player FROM v WHERE s IS NOT NULL AND e IS NOT NULL
), c AS (
  SELECT id, user_name, CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(start_time AS TIMESTAMP) END AS a, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS b FROM calendar_entries
)
SELECT DISTINCT p.id AS booking_id, p.player, p.s AS booking_start, p.e AS booking_end, c.id AS entry_id
FROM p JOIN c ON c.user_name = p.player
WHERE c.a IS NOT NULL AND c.b IS NOT NULL AND p.s < greatest(c.a, c.b) AND p.e > c.a
