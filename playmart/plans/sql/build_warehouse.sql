-- Row counts of the five tables a full build writes from the two feeds.
-- Distinct keys count a null key as one value; the fact counts every
-- (play, catalog record) pair with equal title and artist name.
SELECT 'artists' AS table_name,
       count(DISTINCT artist_id) + CAST(count(*) FILTER (WHERE artist_id IS NULL) > 0 AS BIGINT) AS row_count
FROM song_catalog
UNION ALL
SELECT 'songs', count(DISTINCT song_id) + CAST(count(*) FILTER (WHERE song_id IS NULL) > 0 AS BIGINT)
FROM song_catalog
UNION ALL
SELECT 'users', count(DISTINCT userId) + CAST(count(*) FILTER (WHERE userId IS NULL) > 0 AS BIGINT)
FROM activity_log WHERE page = 'NextSong'
UNION ALL
SELECT 'time_table', count(DISTINCT ts) + CAST(count(*) FILTER (WHERE ts IS NULL) > 0 AS BIGINT)
FROM activity_log WHERE page = 'NextSong'
UNION ALL
SELECT 'songplays', count(*)
FROM activity_log l JOIN song_catalog c ON l.song = c.title AND l.artist = c.artist_name
WHERE l.page = 'NextSong'
