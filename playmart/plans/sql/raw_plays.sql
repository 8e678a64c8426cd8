-- Plays with start_time (UTC), play_day, track label and English weekday name.
SELECT *,
       make_timestamp(ts * 1000) AS start_time,
       CAST(make_timestamp(ts * 1000) AS DATE) AS play_day,
       song || ' — ' || artist AS track,
       dayname(make_timestamp(ts * 1000)) AS weekday
FROM activity_log
WHERE page = 'NextSong'
