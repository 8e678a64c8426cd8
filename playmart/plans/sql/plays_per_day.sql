-- Wide play rows per UTC day of start_time.
SELECT play_day, count(*) AS play_count
FROM (SELECT CAST(timezone('UTC', sp.start_time) AS DATE) AS play_day
FROM wh_songplays sp
JOIN wh_users u ON sp.user_id = u.user_id
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
JOIN wh_time t ON sp.start_time = t.start_time) w
WHERE play_day IS NOT NULL
GROUP BY play_day
ORDER BY play_day
