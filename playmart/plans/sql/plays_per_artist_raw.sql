-- Play events per artist as stored.
SELECT artist, count(*) AS play_count
FROM (SELECT artist FROM activity_log WHERE page = 'NextSong') p
WHERE artist IS NOT NULL
GROUP BY artist
ORDER BY play_count DESC, artist
