-- Common free slots of each group, by the number of invitees with a free slot of their own next to it.
WITH cal AS (
  SELECT id, user_id, user_name, name, description,
         CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(start_time AS TIMESTAMP) END AS a,
         CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(end_time AS TIMESTAMP) END AS b
  FROM calendar_entries
), r AS (
  SELECT request_id, list_distinct(list_filter(invitees, lambda x: x IS NOT NULL)) AS people,
         CASE WHEN regexp_full_match(meeting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(meeting_date AS DATE) END AS day
  FROM group_requests
), inv AS (
  SELECT request_id, day, unnest(people) AS user_name FROM r WHERE day IS NOT NULL
), bad AS (
  SELECT DISTINCT i.request_id FROM inv i JOIN cal c USING (user_name)
  WHERE c.a IS NULL OR (CAST(c.a AS DATE) = i.day AND c.b IS NULL)
), blocked AS (
  SELECT DISTINCT i.request_id, i.user_name, t.k FROM inv i JOIN cal c ON c.user_name = i.user_name AND CAST(c.a AS DATE) = i.day, range(28) t(k)
  WHERE CAST(i.day AS TIMESTAMP) + to_minutes(CAST(540 + 30 * t.k AS BIGINT)) < greatest(c.a, c.b)
    AND CAST(i.day AS TIMESTAMP) + to_minutes(CAST(570 + 30 * t.k AS BIGINT)) > c.a AND c.b IS NOT NULL
), own AS (
  SELECT i.request_id, i.user_name, t.k FROM inv i, range(29) t(k)
  WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.request_id = i.request_id AND b.user_name = i.user_name AND b.k = t.k)
), free AS (
  SELECT r.request_id, t.k, CAST(r.day AS TIMESTAMP) + to_minutes(CAST(540 + 30 * t.k AS BIGINT)) AS s FROM r, range(29) t(k)
  WHERE r.day IS NOT NULL AND r.request_id NOT IN (SELECT request_id FROM bad)
    AND NOT EXISTS (SELECT 1 FROM blocked b WHERE b.request_id = r.request_id AND b.k = t.k)
), counted AS (
  SELECT f.request_id, f.k, f.s, count(DISTINCT o.user_name) AS room
  FROM free f LEFT JOIN own o ON o.request_id = f.request_id AND abs(o.k - f.k) = 1 GROUP BY ALL
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY room DESC, k) AS INTEGER) AS rank,
       s AS slot_start, s + INTERVAL 30 MINUTE AS slot_end, CAST(room AS INTEGER) AS room_count
FROM counted
