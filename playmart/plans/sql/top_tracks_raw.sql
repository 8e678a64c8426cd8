-- Ten most played song — artist labels of the activity log, no catalog join.
SELECT track, count(*) AS play_count
FROM (SELECT song || ' — ' || artist AS track FROM activity_log WHERE page = 'NextSong') p
WHERE track IS NOT NULL
GROUP BY track
ORDER BY play_count DESC, track
LIMIT 10
