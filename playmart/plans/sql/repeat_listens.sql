-- Per ISO week: plays, first plays of each (user, song) pair, and repeats.
WITH facts AS (
  SELECT * FROM wh_songplays
  WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND start_time IS NOT NULL
), plays AS (
  SELECT CAST(isoyear(timezone('UTC', start_time)) AS INTEGER) AS iso_year,
         CAST(weekofyear(timezone('UTC', start_time)) AS INTEGER) AS week,
         count(*) AS plays
  FROM facts GROUP BY ALL
), firsts AS (
  SELECT CAST(isoyear(timezone('UTC', first_time)) AS INTEGER) AS iso_year,
         CAST(weekofyear(timezone('UTC', first_time)) AS INTEGER) AS week,
         count(*) AS first_plays
  FROM (SELECT user_id, song_id, min(start_time) AS first_time FROM facts GROUP BY ALL) f
  GROUP BY ALL
)
SELECT p.iso_year, p.week, p.plays, coalesce(f.first_plays, 0) AS first_plays,
       p.plays - coalesce(f.first_plays, 0) AS repeat_plays,
       (p.plays - coalesce(f.first_plays, 0)) / p.plays AS repeat_share
FROM plays p LEFT JOIN firsts f USING (iso_year, week)
