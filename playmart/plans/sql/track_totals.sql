-- All-time plays per (title, artist name), most played first.
SELECT s.title, a.name AS artist_name, count(*) AS total_plays
FROM wh_songplays sp
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
GROUP BY ALL
ORDER BY total_plays DESC, title NULLS LAST, artist_name NULLS LAST
