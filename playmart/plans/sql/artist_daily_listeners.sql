-- Distinct listeners and plays per (UTC day, artist_id) of the play facts.
SELECT CAST(timezone('UTC', start_time) AS DATE) AS play_day, artist_id,
       count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM wh_songplays
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
GROUP BY ALL
