-- Follow-on slots of requested players that vanish when titles are removed.
WITH p AS (SELECT DISTINCT player2 AS user_name FROM meeting_requests WHERE player2 IS NOT NULL),
fo AS (
  SELECT user_name, arg_min(e, id) AS slot_start
  FROM (SELECT id, user_name, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS e FROM calendar_entries
        WHERE contains(name, 'lecture') AND user_name IS NOT NULL)
  WHERE e IS NOT NULL GROUP BY user_name
)
SELECT user_name, slot_start, slot_start + INTERVAL 30 MINUTE AS slot_end, 'original' AS side
FROM fo WHERE user_name IN (SELECT user_name FROM p)
