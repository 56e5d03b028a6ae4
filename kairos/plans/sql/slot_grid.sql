-- All candidate slots of every request with a valid day.
SELECT request_id, CAST(k + 1 AS INTEGER) AS grid_index,
       CAST(day AS TIMESTAMP) + to_minutes(CAST(540 + 30 * k AS BIGINT)) AS slot_start,
       CAST(day AS TIMESTAMP) + to_minutes(CAST(570 + 30 * k AS BIGINT)) AS slot_end
FROM (SELECT request_id, CASE WHEN regexp_full_match(meeting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(meeting_date AS DATE) END AS day FROM (SELECT DISTINCT ON (request_id) * FROM meeting_requests ORDER BY request_id)) CROSS JOIN range(29) t(k)
WHERE day IS NOT NULL
