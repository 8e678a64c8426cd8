-- Null count of each column declared NOT NULL beyond the primary keys.
SELECT 'artists' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM wh_artists
UNION ALL SELECT 'songs', 'title', 'not_null', count(*) FILTER (WHERE title IS NULL) FROM wh_songs
UNION ALL SELECT 'songs', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM wh_songs
UNION ALL SELECT 'time_table', 'hour', 'not_null', count(*) FILTER (WHERE hour IS NULL) FROM wh_time
UNION ALL SELECT 'time_table', 'day', 'not_null', count(*) FILTER (WHERE day IS NULL) FROM wh_time
UNION ALL SELECT 'time_table', 'week', 'not_null', count(*) FILTER (WHERE week IS NULL) FROM wh_time
UNION ALL SELECT 'time_table', 'month', 'not_null', count(*) FILTER (WHERE month IS NULL) FROM wh_time
UNION ALL SELECT 'time_table', 'year', 'not_null', count(*) FILTER (WHERE year IS NULL) FROM wh_time
UNION ALL SELECT 'time_table', 'weekday', 'not_null', count(*) FILTER (WHERE weekday IS NULL) FROM wh_time
UNION ALL SELECT 'songplays', 'start_time', 'not_null', count(*) FILTER (WHERE start_time IS NULL) FROM wh_songplays
UNION ALL SELECT 'songplays', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM wh_songplays
UNION ALL SELECT 'songplays', 'session_id', 'not_null', count(*) FILTER (WHERE session_id IS NULL) FROM wh_songplays
UNION ALL SELECT 'songplays', 'song_id', 'not_null', count(*) FILTER (WHERE song_id IS NULL) FROM wh_songplays
UNION ALL SELECT 'songplays', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM wh_songplays
