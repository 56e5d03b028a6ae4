-- Merged busy time per person, from the edges of all entries: a block runs from where
-- the number of open entries leaves 0 to where it returns there.
WITH cal AS (
  SELECT id, user_id, user_name, name, description,
         CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(start_time AS TIMESTAMP) END AS a,
         CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(end_time AS TIMESTAMP) END AS b
  FROM calendar_entries
), edges AS (
  SELECT user_name, t, sum(d) AS d FROM (
    SELECT user_name, a AS t, 1 AS d FROM cal WHERE b > a AND user_name IS NOT NULL
    UNION ALL SELECT user_name, b, -1 FROM cal WHERE b > a AND user_name IS NOT NULL)
  GROUP BY ALL
), level AS (
  SELECT user_name, t, sum(d) OVER (PARTITION BY user_name ORDER BY t) AS open, d FROM edges
), turns AS (
  SELECT user_name, t, open, coalesce(lag(open) OVER (PARTITION BY user_name ORDER BY t), 0) AS before FROM level
), ends AS (
  SELECT user_name, t, before, lead(t) OVER (PARTITION BY user_name ORDER BY t) AS until
  FROM turns WHERE (open = 0) <> (before = 0)
)
SELECT user_name, t AS busy_start, until AS busy_end,
       user_name IN (SELECT user_name FROM cal WHERE user_name IS NOT NULL AND (a IS NULL OR b IS NULL)) AS has_bad_row
FROM ends WHERE before = 0
