-- One row per song_id: the lowest (title, artist_id, year, duration).
SELECT song_id, title, artist_id, year, duration
FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY
           title NULLS FIRST, artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn
  FROM song_catalog
) r
WHERE rn = 1
