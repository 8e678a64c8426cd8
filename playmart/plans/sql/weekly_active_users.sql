-- Distinct listeners and plays per ISO week and level at play time.
SELECT CAST(isoyear(timezone('UTC', start_time)) AS INTEGER) AS iso_year,
       CAST(weekofyear(timezone('UTC', start_time)) AS INTEGER) AS week,
       level,
       count(DISTINCT user_id) AS active_users,
       count(*) AS plays
FROM wh_songplays
WHERE user_id IS NOT NULL
GROUP BY ALL
ORDER BY iso_year NULLS LAST, week NULLS LAST, level
