-- Free slots left per person and day with entries.
WITH c AS (
  SELECT user_name, CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(start_time AS TIMESTAMP) END AS a, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS b FROM calendar_entries WHERE user_name IS NOT NULL
), pd AS (
  SELECT user_name, CAST(a AS DATE) AS day, bool_or(b IS NULL) AS has_bad_row FROM c WHERE a IS NOT NULL GROUP BY ALL
), g AS (
  SELECT pd.*, t.k, CAST(day AS TIMESTAMP) + to_minutes(CAST(540 + 30 * t.k AS BIGINT)) AS s
  FROM pd CROSS JOIN range(29) t(k)
), free AS (
  SELECT * FROM g WHERE k = 28 OR NOT EXISTS (
    SELECT 1 FROM c WHERE c.user_name = g.user_name AND CAST(c.a AS DATE) = g.day AND c.b IS NOT NULL
      AND g.s < greatest(c.a, c.b) AND g.s + INTERVAL 30 MINUTE > c.a)
)
SELECT user_name, day, CAST(count(*) AS INTEGER) AS free_count, min(s) AS first_free, bool_or(has_bad_row) AS has_bad_row
FROM free GROUP BY user_name, day
