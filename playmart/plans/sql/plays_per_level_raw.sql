-- Play events per level as stored.
SELECT level, count(*) AS play_count
FROM (SELECT level FROM activity_log WHERE page = 'NextSong') p
WHERE level IS NOT NULL
GROUP BY level
ORDER BY play_count DESC, level
