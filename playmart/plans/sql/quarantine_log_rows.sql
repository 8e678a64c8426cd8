-- Log rows that cannot enter the warehouse, with the first failing rule.
SELECT *
FROM (
  SELECT *,
         CASE
           WHEN ts IS NULL THEN 'null_ts'
           WHEN page IS NULL THEN 'null_page'
           WHEN page = 'NextSong' AND userId IS NULL THEN 'play_without_user'
           WHEN page = 'NextSong' AND sessionId IS NULL THEN 'play_without_session'
           WHEN page = 'NextSong' AND (song IS NULL OR artist IS NULL) THEN 'play_without_song'
         END AS reason
  FROM activity_log
) t
WHERE reason IS NOT NULL
