-- Row counts of the five tables before and after both feeds are merged into them.
WITH plays AS (SELECT * FROM activity_log WHERE page = 'NextSong')
SELECT 'artists' AS table_name, (SELECT count(*) FROM wh_artists) AS rows_before,
       (SELECT count(*) FROM wh_artists w WHERE NOT EXISTS
          (SELECT 1 FROM song_catalog c WHERE c.artist_id IS NOT DISTINCT FROM w.artist_id))
       + (SELECT count(*) FROM (SELECT DISTINCT artist_id FROM song_catalog)) AS rows_after
UNION ALL
SELECT 'songs', (SELECT count(*) FROM wh_songs),
       (SELECT count(*) FROM wh_songs w WHERE NOT EXISTS
          (SELECT 1 FROM song_catalog c WHERE c.song_id IS NOT DISTINCT FROM w.song_id))
       + (SELECT count(*) FROM (SELECT DISTINCT song_id FROM song_catalog))
UNION ALL
SELECT 'users', (SELECT count(*) FROM wh_users),
       (SELECT count(*) FROM wh_users w WHERE NOT EXISTS
          (SELECT 1 FROM plays p WHERE p.userId IS NOT DISTINCT FROM w.user_id))
       + (SELECT count(*) FROM (SELECT DISTINCT userId FROM plays))
UNION ALL
SELECT 'time_table', (SELECT count(*) FROM wh_time),
       (SELECT count(*) FROM wh_time)
       + (SELECT count(*) FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS t FROM plays) i WHERE NOT EXISTS
            (SELECT 1 FROM wh_time w WHERE timezone('UTC', w.start_time) IS NOT DISTINCT FROM i.t))
UNION ALL
SELECT 'songplays', (SELECT count(*) FROM wh_songplays),
       (SELECT count(*) FROM wh_songplays)
       + (SELECT count(*) FROM plays p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name)
