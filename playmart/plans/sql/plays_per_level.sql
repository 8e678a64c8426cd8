-- Wide play rows per level of the fact row (level at play time).
SELECT level, count(*) AS play_count
FROM (SELECT sp.level
FROM wh_songplays sp
JOIN wh_users u ON sp.user_id = u.user_id
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
JOIN wh_time t ON sp.start_time = t.start_time) w
WHERE level IS NOT NULL
GROUP BY level
ORDER BY play_count DESC, level
