-- All entries of the person with the most entries, without titles.
SELECT id, user_id, user_name, CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(start_time AS TIMESTAMP) END AS start_ts, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS end_ts
FROM calendar_entries
WHERE user_name = (SELECT user_name FROM calendar_entries WHERE user_name IS NOT NULL
                   GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 1)
