-- Play events per firstName, space, lastName of the event.
SELECT "user", count(*) AS play_count
FROM (SELECT firstName || ' ' || lastName AS "user" FROM activity_log WHERE page = 'NextSong') p
WHERE "user" IS NOT NULL
GROUP BY "user"
ORDER BY play_count DESC, "user"
