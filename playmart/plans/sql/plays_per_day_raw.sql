-- Play events per UTC day of ts (epoch milliseconds).
SELECT play_day, count(*) AS play_count
FROM (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_day FROM activity_log WHERE page = 'NextSong') p
WHERE play_day IS NOT NULL
GROUP BY play_day
ORDER BY play_day
