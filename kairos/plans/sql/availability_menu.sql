-- Each request's free slots as one numbered menu text.
WITH req AS (
  SELECT DISTINCT ON (request_id) * FROM meeting_requests ORDER BY request_id
), r AS (
  SELECT request_id, player1, player2, slot_index, meeting_name, meeting_description,
         CASE WHEN regexp_full_match(meeting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(meeting_date AS DATE) END AS day
  FROM req
), cal AS (
  SELECT id, user_name,
         CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(start_time AS TIMESTAMP) END AS a,
         CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(end_time AS TIMESTAMP) END AS b
  FROM calendar_entries
), inv AS (
  SELECT DISTINCT request_id, day, user_name
  FROM (SELECT request_id, day, unnest([player1, player2]) AS user_name FROM r WHERE day IS NOT NULL)
  WHERE user_name IS NOT NULL
), bad AS (
  SELECT DISTINCT i.request_id
  FROM inv i JOIN cal c ON c.user_name = i.user_name
  WHERE c.a IS NULL OR (CAST(c.a AS DATE) = i.day AND c.b IS NULL)
), grid AS (
  SELECT r.request_id, r.day, t.k,
         CAST(r.day AS TIMESTAMP) + to_minutes(CAST(540 + 30 * t.k AS BIGINT)) AS s
  FROM r CROSS JOIN range(29) t(k)
  WHERE r.day IS NOT NULL AND r.request_id NOT IN (SELECT request_id FROM bad)
), blocked AS (
  SELECT DISTINCT g.request_id, g.k
  FROM grid g
  JOIN inv i ON i.request_id = g.request_id
  JOIN cal c ON c.user_name = i.user_name AND CAST(c.a AS DATE) = g.day
  WHERE g.k <= 27 AND c.b IS NOT NULL
    AND g.s < greatest(c.a, c.b) AND g.s + INTERVAL 30 MINUTE > c.a
), free AS (
  SELECT g.request_id,
         CAST(row_number() OVER (PARTITION BY g.request_id ORDER BY g.k) AS INTEGER) AS slot_index,
         g.s AS slot_start,
         g.s + INTERVAL 30 MINUTE AS slot_end
  FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.request_id = g.request_id AND b.k = g.k)
), lab AS (
  SELECT request_id, slot_index,
         '[' || slot_index || '] ' ||
         CAST(CASE WHEN hour(slot_start) % 12 = 0 THEN 12 ELSE hour(slot_start) % 12 END AS VARCHAR)
           || ':' || lpad(CAST(minute(slot_start) AS VARCHAR), 2, '0')
           || CASE WHEN hour(slot_start) < 12 THEN ' AM' ELSE ' PM' END AS line
  FROM free
)
SELECT request_id, CAST(count(*) AS INTEGER) AS slot_count,
       string_agg(line, chr(10) ORDER BY slot_index) AS menu
FROM lab GROUP BY request_id
