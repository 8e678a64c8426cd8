-- Plays with no catalog record of equal title and artist name, per (song, artist).
SELECT song, artist, count(*) AS play_count
FROM activity_log l
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog c
                  WHERE c.title = l.song AND c.artist_name = l.artist)
GROUP BY song, artist
