-- Group requests with the day parsed and nulls and repeats removed from the list.
SELECT request_id, submitted_at, meeting_date, day, organizer, people,
       CAST(len(people) AS INTEGER) AS invitee_count, meeting_name
FROM (SELECT *, CASE WHEN regexp_full_match(meeting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(meeting_date AS DATE) END AS day,
             list_filter(invitees, lambda x, i: x IS NOT NULL AND list_position(invitees, x) = i) AS people
      FROM group_requests)
