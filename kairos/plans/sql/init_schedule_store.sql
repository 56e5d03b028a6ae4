-- Columns, types, nullability and labels of the schedule tables.
SELECT * FROM (VALUES
  ('calendar', 'id', 'bigint', false, 'any'), ('calendar', 'user_id', 'bigint', true, 'any'),
  ('calendar', 'user_name', 'string', true, 'any'), ('calendar', 'name', 'string', true, 'secret'),
  ('calendar', 'description', 'string', true, 'secret'), ('calendar', 'start_time', 'timestamp_ntz', true, 'any'),
  ('calendar', 'end_time', 'timestamp_ntz', true, 'any'),
  ('bookings', 'id', 'bigint', true, 'any'), ('bookings', 'player1', 'string', true, 'any'),
  ('bookings', 'player2', 'string', true, 'any'), ('bookings', 'name', 'string', true, 'secret'),
  ('bookings', 'description', 'string', true, 'secret'), ('bookings', 'start_time', 'timestamp_ntz', true, 'any'),
  ('bookings', 'end_time', 'timestamp_ntz', true, 'any')
) t(table_name, column_name, data_type, nullable, label)
