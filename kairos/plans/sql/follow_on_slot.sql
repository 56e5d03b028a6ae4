-- Half hour after the first 'lecture' entry of the person with most such entries.
WITH p AS (SELECT user_name FROM calendar_entries WHERE user_name IS NOT NULL AND contains(name, 'lecture')
           GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 1),
c AS (SELECT id, user_name, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS e FROM calendar_entries
      WHERE contains(name, 'lecture') AND user_name = (SELECT user_name FROM p))
SELECT user_name, arg_min(e, id) AS slot_start, arg_min(e, id) + INTERVAL 30 MINUTE AS slot_end, 'secret' AS label
FROM c WHERE e IS NOT NULL GROUP BY user_name
