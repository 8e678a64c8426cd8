-- Row count of each warehouse table.
SELECT 'artists' AS table_name, count(*) AS row_count FROM wh_artists
UNION ALL SELECT 'songs', count(*) FROM wh_songs
UNION ALL SELECT 'users', count(*) FROM wh_users
UNION ALL SELECT 'time_table', count(*) FROM wh_time
UNION ALL SELECT 'songplays', count(*) FROM wh_songplays
