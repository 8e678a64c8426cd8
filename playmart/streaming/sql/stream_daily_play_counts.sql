-- Final plays per (UTC day, song, artist) once the whole log has streamed in.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_day, song, artist, count(*) AS play_count
FROM activity_log
WHERE page = 'NextSong'
GROUP BY ALL
