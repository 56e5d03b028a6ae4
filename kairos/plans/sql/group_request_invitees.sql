-- Distinct invitees of every group request with place and organizer flag.
SELECT request_id, user_name, day, CAST(min(pos) AS INTEGER) AS position, coalesce(bool_or(user_name = organizer), false) AS is_organizer
FROM (SELECT request_id, organizer, CASE WHEN regexp_full_match(meeting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(meeting_date AS DATE) END AS day,
             unnest(invitees) AS user_name, unnest(range(1, len(invitees) + 1)) AS pos
      FROM group_requests)
WHERE user_name IS NOT NULL
GROUP BY request_id, user_name, day
