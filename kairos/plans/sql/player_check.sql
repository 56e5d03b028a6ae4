-- Whether each player of a request owns at least one entry.
SELECT request_id,
       coalesce(player1 IN (SELECT user_name FROM calendar_entries WHERE user_name IS NOT NULL), false) AS player1_known,
       coalesce(player2 IN (SELECT user_name FROM calendar_entries WHERE user_name IS NOT NULL), false) AS player2_known
FROM (SELECT DISTINCT ON (request_id) * FROM meeting_requests ORDER BY request_id)
