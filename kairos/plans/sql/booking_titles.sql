-- Title and description of every request as the booking would carry them.
SELECT request_id,
       '[Chess-Event] ' || CASE WHEN meeting_name IS NULL OR meeting_name = ''
                               THEN coalesce(player1, '') || ' - ' || coalesce(player2, '')
                               ELSE meeting_name END AS name,
       '[Chess-Event] ' || coalesce(meeting_description, '') AS description
FROM (SELECT DISTINCT ON (request_id) * FROM meeting_requests ORDER BY request_id)
