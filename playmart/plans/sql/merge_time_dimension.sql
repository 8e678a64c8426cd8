-- Loaded time rows, plus the batch's play instants they lack, with UTC parts.
WITH instants AS (
  SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
  FROM activity_log WHERE page = 'NextSong'
), fresh AS (
  SELECT i.start_time FROM instants i
  WHERE NOT EXISTS (SELECT 1 FROM wh_time t
                    WHERE timezone('UTC', t.start_time) IS NOT DISTINCT FROM i.start_time)
)
SELECT timezone('UTC', start_time) AS start_time, hour, day, week, month, year, weekday FROM wh_time
UNION ALL
SELECT start_time,
       CAST(hour(start_time) AS INTEGER), CAST(day(start_time) AS INTEGER),
       CAST(weekofyear(start_time) AS INTEGER), CAST(month(start_time) AS INTEGER),
       CAST(year(start_time) AS INTEGER), CAST(dayofweek(start_time) + 1 AS INTEGER)
FROM fresh
