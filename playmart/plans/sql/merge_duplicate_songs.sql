-- Lowest id of each song, where records with one id or one pair of names are one song.
WITH RECURSIVE named AS (
  SELECT DISTINCT song_id, title, artist_name FROM song_catalog
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL
), links AS (
  SELECT DISTINCT a.song_id AS a, b.song_id AS b FROM named a JOIN named b USING (title, artist_name)
), reached(song_id, other) AS (
  SELECT DISTINCT song_id, song_id FROM song_catalog WHERE song_id IS NOT NULL
  UNION
  SELECT r.song_id, l.b FROM reached r JOIN links l ON r.other = l.a
), main AS (
  SELECT song_id, min(other) AS main_song_id FROM reached GROUP BY song_id
), names AS (
  SELECT DISTINCT title, artist_name, main_song_id FROM named JOIN main USING (song_id)
), plays AS (
  SELECT main_song_id, count(*) AS play_count
  FROM activity_log JOIN names ON song = title AND artist = artist_name
  WHERE page = 'NextSong'
  GROUP BY main_song_id
)
SELECT song_id, main_song_id, coalesce(play_count, 0) AS play_count
FROM main LEFT JOIN plays USING (main_song_id)
