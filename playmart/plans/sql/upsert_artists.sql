-- Loaded artists whose id the catalog lacks (null-safe), plus the catalog's artists.
WITH fresh AS (
  SELECT artist_id, name, location, latitude, longitude
  FROM (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude,
           row_number() OVER (PARTITION BY artist_id ORDER BY
             song_id NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
             artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
    FROM song_catalog
  ) r WHERE rn = 1
)
SELECT * FROM wh_artists a
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.artist_id IS NOT DISTINCT FROM a.artist_id)
UNION ALL
SELECT * FROM fresh
