-- Plays and listening span of each (user, session) among the log's plays.
SELECT userId AS user_id, sessionId AS session_id, count(*) AS plays,
       min(make_timestamp(ts * 1000)) AS first_play,
       max(make_timestamp(ts * 1000)) AS last_play,
       (max(ts) - min(ts)) / 60000.0 AS listening_minutes
FROM activity_log
WHERE page = 'NextSong'
GROUP BY userId, sessionId
