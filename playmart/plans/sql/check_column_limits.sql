-- Values longer than the declared length, and 32-bit columns out of range.
SELECT 'artists' AS table_name, 'artist_id' AS column_name, 'max_length_64' AS rule, count(*) FILTER (WHERE length(artist_id) > 64) AS violations FROM wh_artists
UNION ALL SELECT 'artists', 'name', 'max_length_255', count(*) FILTER (WHERE length(name) > 255) FROM wh_artists
UNION ALL SELECT 'artists', 'location', 'max_length_255', count(*) FILTER (WHERE length(location) > 255) FROM wh_artists
UNION ALL SELECT 'songs', 'song_id', 'max_length_64', count(*) FILTER (WHERE length(song_id) > 64) FROM wh_songs
UNION ALL SELECT 'songs', 'artist_id', 'max_length_64', count(*) FILTER (WHERE length(artist_id) > 64) FROM wh_songs
UNION ALL SELECT 'songs', 'title', 'max_length_255', count(*) FILTER (WHERE length(title) > 255) FROM wh_songs
UNION ALL SELECT 'songs', 'year', 'int32_range', count(*) FILTER (WHERE year NOT BETWEEN -2147483648 AND 2147483647) FROM wh_songs
UNION ALL SELECT 'users', 'user_id', 'max_length_64', count(*) FILTER (WHERE length(user_id) > 64) FROM wh_users
UNION ALL SELECT 'users', 'first_name', 'max_length_100', count(*) FILTER (WHERE length(first_name) > 100) FROM wh_users
UNION ALL SELECT 'users', 'last_name', 'max_length_100', count(*) FILTER (WHERE length(last_name) > 100) FROM wh_users
UNION ALL SELECT 'users', 'gender', 'max_length_1', count(*) FILTER (WHERE length(gender) > 1) FROM wh_users
UNION ALL SELECT 'users', 'level', 'max_length_20', count(*) FILTER (WHERE length(level) > 20) FROM wh_users
UNION ALL SELECT 'songplays', 'user_id', 'max_length_64', count(*) FILTER (WHERE length(user_id) > 64) FROM wh_songplays
UNION ALL SELECT 'songplays', 'song_id', 'max_length_64', count(*) FILTER (WHERE length(song_id) > 64) FROM wh_songplays
UNION ALL SELECT 'songplays', 'artist_id', 'max_length_64', count(*) FILTER (WHERE length(artist_id) > 64) FROM wh_songplays
UNION ALL SELECT 'songplays', 'level', 'max_length_20', count(*) FILTER (WHERE length(level) > 20) FROM wh_songplays
UNION ALL SELECT 'songplays', 'location', 'max_length_255', count(*) FILTER (WHERE length(location) > 255) FROM wh_songplays
UNION ALL SELECT 'songplays', 'session_id', 'int32_range', count(*) FILTER (WHERE session_id NOT BETWEEN -2147483648 AND 2147483647) FROM wh_songplays
