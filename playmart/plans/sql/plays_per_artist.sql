-- Wide play rows per artist name.
SELECT artist, count(*) AS play_count
FROM (SELECT a.name AS artist
FROM wh_songplays sp
JOIN wh_users u ON sp.user_id = u.user_id
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
JOIN wh_time t ON sp.start_time = t.start_time) w
WHERE artist IS NOT NULL
GROUP BY artist
ORDER BY play_count DESC, artist
