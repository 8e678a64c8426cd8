-- Play events per English day name of ts in UTC, Monday first.
SELECT weekday, count(*) AS play_count
FROM (SELECT dayname(make_timestamp(ts * 1000)) AS weekday,
             isodow(make_timestamp(ts * 1000)) AS pos FROM activity_log WHERE page = 'NextSong') p
WHERE weekday IS NOT NULL
GROUP BY weekday
ORDER BY min(pos)
