-- Bookings moved after player2's first lecture, with labels.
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
), fc AS (
  SELECT request_id, count(*) AS n FROM free GROUP BY request_id
), known AS (
  SELECT DISTINCT user_name FROM calendar_entries WHERE user_name IS NOT NULL
), outcome AS (
  SELECT r.*,
    CASE WHEN r.day IS NULL THEN 'bad_date'
         WHEN r.request_id IN (SELECT request_id FROM bad) THEN 'bad_calendar_row'
         WHEN r.slot_index IS NULL OR r.slot_index < 1 OR r.slot_index > coalesce(fc.n, 0) THEN 'bad_slot_index'
         WHEN r.player1 IS NULL OR r.player2 IS NULL
              OR r.player1 NOT IN (SELECT user_name FROM known)
              OR r.player2 NOT IN (SELECT user_name FROM known) THEN 'unknown_player'
    END AS reason
  FROM r LEFT JOIN fc USING (request_id)
), booked AS (
  SELECT o.request_id, o.player2, f.slot_start AS start_time, f.slot_end AS end_time
  FROM outcome o JOIN free f ON f.request_id = o.request_id AND f.slot_index = o.slot_index
  WHERE o.reason IS NULL
), fo AS (
  SELECT user_name, arg_min(e, id) AS fs
  FROM (SELECT id, user_name, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS e FROM calendar_entries
        WHERE contains(name, 'lecture') AND user_name IS NOT NULL)
  WHERE e IS NOT NULL GROUP BY user_name
)
SELECT b.request_id,
       coalesce(fo.fs, b.start_time) AS start_time,
       CASE WHEN fo.fs IS NULL THEN b.end_time ELSE fo.fs + INTERVAL 30 MINUTE END AS end_time,
       'any' AS id_label, 'any' AS player_label, 'secret' AS time_label, 'secret' AS text_label
FROM booked b LEFT JOIN fo ON fo.user_name = b.player2
