-- Entries starting on the day most entries start.
WITH c AS (SELECT id, user_name, CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(start_time AS TIMESTAMP) END AS start_ts, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS end_ts FROM calendar_entries)
SELECT id, user_name, start_ts, end_ts FROM c
WHERE CAST(start_ts AS DATE) = (SELECT CAST(start_ts AS DATE) AS d FROM c WHERE start_ts IS NOT NULL
                                GROUP BY d ORDER BY count(*) DESC, d LIMIT 1)
