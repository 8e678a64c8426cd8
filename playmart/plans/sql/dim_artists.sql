-- One row per artist_id: the record with the lowest song_id, then lowest attributes.
SELECT artist_id, name, location, latitude, longitude
FROM (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude,
         row_number() OVER (PARTITION BY artist_id ORDER BY
           song_id NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
           artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
  FROM song_catalog
) r
WHERE rn = 1
