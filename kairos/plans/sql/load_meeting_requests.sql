-- One row per request with the wanted day parsed.
SELECT request_id, submitted_at, meeting_date, CASE WHEN regexp_full_match(meeting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(meeting_date AS DATE) END AS day, player1, player2, slot_index,
       meeting_name, meeting_description
FROM (SELECT DISTINCT ON (request_id) * FROM meeting_requests ORDER BY request_id)
