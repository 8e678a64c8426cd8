-- Column definitions of the five declared warehouse tables.
SELECT * FROM (VALUES
  ('artists', 1, 'artist_id', 'string', true),
  ('artists', 2, 'name', 'string', true),
  ('artists', 3, 'location', 'string', false),
  ('artists', 4, 'latitude', 'double', false),
  ('artists', 5, 'longitude', 'double', false),
  ('songs', 1, 'song_id', 'string', true),
  ('songs', 2, 'title', 'string', true),
  ('songs', 3, 'artist_id', 'string', true),
  ('songs', 4, 'year', 'bigint', false),
  ('songs', 5, 'duration', 'double', false),
  ('users', 1, 'user_id', 'string', true),
  ('users', 2, 'first_name', 'string', false),
  ('users', 3, 'last_name', 'string', false),
  ('users', 4, 'gender', 'string', false),
  ('users', 5, 'level', 'string', false),
  ('time_table', 1, 'start_time', 'timestamp', true),
  ('time_table', 2, 'hour', 'int', true),
  ('time_table', 3, 'day', 'int', true),
  ('time_table', 4, 'week', 'int', true),
  ('time_table', 5, 'month', 'int', true),
  ('time_table', 6, 'year', 'int', true),
  ('time_table', 7, 'weekday', 'int', true),
  ('songplays', 1, 'start_time', 'timestamp', true),
  ('songplays', 2, 'user_id', 'string', true),
  ('songplays', 3, 'level', 'string', false),
  ('songplays', 4, 'session_id', 'bigint', true),
  ('songplays', 5, 'location', 'string', false),
  ('songplays', 6, 'user_agent', 'string', false),
  ('songplays', 7, 'song_id', 'string', true),
  ('songplays', 8, 'artist_id', 'string', true),
  ('songplays', 9, 'songplay_id', 'bigint', true)
) AS t(table_name, position, column_name, data_type, not_null)
