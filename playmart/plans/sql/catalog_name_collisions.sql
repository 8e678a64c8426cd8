-- (title, artist_name) pairs held by more than one catalog record.
SELECT title, artist_name, count(*) AS record_count, count(DISTINCT song_id) AS song_id_count
FROM song_catalog
WHERE title IS NOT NULL AND artist_name IS NOT NULL
GROUP BY title, artist_name
HAVING count(*) > 1
