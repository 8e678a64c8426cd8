-- Loaded songs whose id the catalog lacks (null-safe), plus the catalog's songs.
WITH fresh AS (
  SELECT song_id, title, artist_id, year, duration
  FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY
             title NULLS FIRST, artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn
    FROM song_catalog
  ) r WHERE rn = 1
)
SELECT * FROM wh_songs s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.song_id IS NOT DISTINCT FROM s.song_id)
UNION ALL
SELECT * FROM fresh
