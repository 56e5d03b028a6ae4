-- Distinct invitees of every request with a valid day.
SELECT DISTINCT request_id, day, user_name
FROM (SELECT request_id, CASE WHEN regexp_full_match(meeting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(meeting_date AS DATE) END AS day, unnest([player1, player2]) AS user_name FROM meeting_requests)
WHERE day IS NOT NULL AND user_name IS NOT NULL
