-- One row per distinct play instant with its UTC calendar parts (Sunday = 1).
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
      FROM activity_log WHERE page = 'NextSong') d
