-- Calendar entries without their secret columns.
SELECT id, user_id, user_name, start_time, end_time FROM calendar_entries
