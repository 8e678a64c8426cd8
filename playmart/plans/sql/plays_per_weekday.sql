-- Wide play rows per English day name of start_time in UTC, Monday first.
SELECT weekday, count(*) AS play_count
FROM (SELECT dayname(timezone('UTC', sp.start_time)) AS weekday,
             isodow(timezone('UTC', sp.start_time)) AS pos
FROM wh_songplays sp
JOIN wh_users u ON sp.user_id = u.user_id
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
JOIN wh_time t ON sp.start_time = t.start_time) w
WHERE weekday IS NOT NULL
GROUP BY weekday
ORDER BY min(pos)
