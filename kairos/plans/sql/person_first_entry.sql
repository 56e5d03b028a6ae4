-- Lowest-id entry of every exact person name.
SELECT user_name, id, user_id, name, description, start_time, end_time
FROM (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY id) AS rn
      FROM calendar_entries WHERE user_name IS NOT NULL)
WHERE rn = 1
