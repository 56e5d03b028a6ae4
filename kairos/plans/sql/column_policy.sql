-- Label of every column of the raw tables.
WITH cols AS (
  SELECT 'calendar_entries' AS table_name, unnest(['id','user_id','user_name','name','description','start_time','end_time']) AS column_name
  UNION ALL SELECT 'meeting_requests', unnest(['request_id','submitted_at','meeting_date','player1','player2','slot_index','meeting_name','meeting_description'])
  UNION ALL SELECT 'bookings', unnest(['id','player1','player2','name','description','start_time','end_time'])
  UNION ALL SELECT 'group_requests', unnest(['request_id','submitted_at','meeting_date','organizer','invitees','meeting_name'])
)
SELECT c.table_name, c.column_name,
       coalesce((SELECT max(label) FROM column_labels l WHERE l.table_name = c.table_name AND l.column_name = c.column_name),
                (SELECT max(label) FROM column_labels l WHERE l.table_name = c.table_name AND l.column_name IS NULL),
                'secret') AS label
FROM cols c
