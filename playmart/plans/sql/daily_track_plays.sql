-- Plays per (UTC day, title, artist name) over the fact joined to songs and artists.
SELECT CAST(timezone('UTC', sp.start_time) AS DATE) AS play_day,
       s.title, a.name AS artist_name, count(*) AS play_count
FROM wh_songplays sp
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
GROUP BY ALL
