-- Null keys plus surplus rows of repeated keys, per declared primary key.
SELECT 'artists' AS table_name, 'artist_id' AS column_name, 'primary_key' AS rule,
       CAST(count(*) - count(DISTINCT artist_id) AS BIGINT) AS violations FROM wh_artists
UNION ALL SELECT 'songs', 'song_id', 'primary_key', CAST(count(*) - count(DISTINCT song_id) AS BIGINT) FROM wh_songs
UNION ALL SELECT 'users', 'user_id', 'primary_key', CAST(count(*) - count(DISTINCT user_id) AS BIGINT) FROM wh_users
UNION ALL SELECT 'time_table', 'start_time', 'primary_key', CAST(count(*) - count(DISTINCT start_time) AS BIGINT) FROM wh_time
UNION ALL SELECT 'songplays', 'songplay_id', 'primary_key', CAST(count(*) - count(DISTINCT songplay_id) AS BIGINT) FROM wh_songplays
