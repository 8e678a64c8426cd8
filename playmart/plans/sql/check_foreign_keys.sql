-- Referring rows whose non-null value equals no value of the referenced column.
SELECT 'songs' AS table_name, 'artist_id' AS column_name, 'foreign_key' AS rule,
       (SELECT count(*) FROM wh_songs c WHERE c.artist_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM wh_artists p WHERE p.artist_id = c.artist_id)) AS violations
UNION ALL SELECT 'songplays', 'start_time', 'foreign_key',
       (SELECT count(*) FROM wh_songplays c WHERE c.start_time IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM wh_time p WHERE p.start_time = c.start_time))
UNION ALL SELECT 'songplays', 'user_id', 'foreign_key',
       (SELECT count(*) FROM wh_songplays c WHERE c.user_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM wh_users p WHERE p.user_id = c.user_id))
UNION ALL SELECT 'songplays', 'song_id', 'foreign_key',
       (SELECT count(*) FROM wh_songplays c WHERE c.song_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM wh_songs p WHERE p.song_id = c.song_id))
UNION ALL SELECT 'songplays', 'artist_id', 'foreign_key',
       (SELECT count(*) FROM wh_songplays c WHERE c.artist_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM wh_artists p WHERE p.artist_id = c.artist_id))
