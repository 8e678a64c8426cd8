-- Plays and distinct listeners per UTC weekday and hour of day, Monday first.
SELECT dayname(timezone('UTC', start_time)) AS weekday,
       CAST(hour(timezone('UTC', start_time)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM wh_songplays
WHERE start_time IS NOT NULL
GROUP BY ALL
ORDER BY min(isodow(timezone('UTC', start_time))), hour
