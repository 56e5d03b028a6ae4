-- Players held by several distinct bookings that start together.
WITH b AS (
  SELECT DISTINCT * FROM bookings
), v AS (
  SELECT id, player1, player2, CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(start_time AS TIMESTAMP) END AS start_ts, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS end_ts FROM b
), p AS (
  SELECT id, start_ts, unnest(list_distinct([player1, player2])) AS player FROM v
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
)
SELECT player, start_ts, CAST(count(*) AS INTEGER) AS booking_count, list_sort(list(id)) AS ids
FROM p WHERE player IS NOT NULL GROUP BY player, start_ts HAVING count(*) >= 2
