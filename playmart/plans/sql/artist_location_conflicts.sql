-- Catalog artists whose records disagree on location or on coordinates.
SELECT artist_id, count(*) AS records,
       count(DISTINCT artist_location) AS locations,
       count(DISTINCT {'lat': artist_latitude, 'lon': artist_longitude})
         FILTER (WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL) AS coordinate_pairs
FROM song_catalog
WHERE artist_id IS NOT NULL
GROUP BY artist_id
HAVING count(DISTINCT artist_location) > 1
    OR count(DISTINCT {'lat': artist_latitude, 'lon': artist_longitude})
         FILTER (WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL) > 1
