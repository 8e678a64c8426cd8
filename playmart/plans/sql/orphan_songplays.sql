-- Fact rows whose song_id has no row in songs; a null song_id counts.
SELECT count(*) AS orphan_songplays
FROM wh_songplays sp
WHERE NOT EXISTS (SELECT 1 FROM wh_songs s WHERE s.song_id = sp.song_id)
