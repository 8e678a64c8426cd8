-- Changes of level between consecutive plays of each user.
SELECT user_id, changed_at, from_level, to_level
FROM (
  SELECT userId AS user_id, make_timestamp(ts * 1000) AS changed_at, level AS to_level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId NULLS FIRST,
                          itemInSession NULLS FIRST, level) AS from_level
  FROM activity_log
  WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
) c
WHERE from_level IS NOT NULL AND from_level <> to_level
