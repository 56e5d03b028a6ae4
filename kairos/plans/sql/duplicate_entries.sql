-- Groups of entries with equal content under different ids.
SELECT min(id) AS keep_id, CAST(count(*) - 1 AS INTEGER) AS dup_count,
       list_sort(list(id))[2:] AS dup_ids
FROM calendar_entries
GROUP BY user_id, user_name, name, description, start_time, end_time
HAVING count(*) >= 2
