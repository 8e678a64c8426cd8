-- Ten most played track labels (title — artist name) over the wide play table.
SELECT track, count(*) AS play_count
FROM (SELECT s.title || ' — ' || a.name AS track
FROM wh_songplays sp
JOIN wh_users u ON sp.user_id = u.user_id
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
JOIN wh_time t ON sp.start_time = t.start_time) w
WHERE track IS NOT NULL
GROUP BY track
ORDER BY play_count DESC, track
LIMIT 10
