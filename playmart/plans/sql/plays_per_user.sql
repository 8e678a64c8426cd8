-- Wide play rows per user display name (first name, space, last name).
SELECT "user", count(*) AS play_count
FROM (SELECT u.first_name || ' ' || u.last_name AS "user"
FROM wh_songplays sp
JOIN wh_users u ON sp.user_id = u.user_id
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
JOIN wh_time t ON sp.start_time = t.start_time) w
WHERE "user" IS NOT NULL
GROUP BY "user"
ORDER BY play_count DESC, "user"
