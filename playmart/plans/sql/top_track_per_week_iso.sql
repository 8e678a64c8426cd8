-- The most played track per ISO week, labelled by ISO week-numbering year.
WITH weekly AS (
  SELECT t.week, CAST(isoyear(timezone('UTC', sp.start_time)) AS INTEGER) AS iso_year,
         s.title, a.name AS artist_name, count(*) AS weekly_plays
  FROM wh_songplays sp
JOIN wh_songs s ON sp.song_id = s.song_id
JOIN wh_artists a ON sp.artist_id = a.artist_id
  JOIN wh_time t ON sp.start_time = t.start_time
  GROUP BY ALL
)
SELECT week, iso_year, title, artist_name, weekly_plays
FROM (SELECT *, row_number() OVER (PARTITION BY week, iso_year
        ORDER BY weekly_plays DESC, title NULLS LAST, artist_name NULLS LAST) AS rn
      FROM weekly) r
WHERE rn = 1
ORDER BY iso_year, week
