WITH listens AS (
  SELECT DISTINCT artist_id, user_id FROM wh_songplays WHERE artist_id IS NOT NULL AND user_id IS NOT NULL
), sizes AS (
  SELECT artist_id, count(*) AS listeners FROM listens GROUP BY artist_id
), shared AS (
  SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS listeners_shared
  FROM listens a JOIN listens b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
  GROUP BY ALL HAVING count(*) >= 2
), ranked AS (
  SELECT s.*, listeners_shared / (x.listeners + y.listeners - listeners_shared) AS similarity
  FROM shared s JOIN sizes x USING (artist_id) JOIN sizes y ON y.artist_id = similar_artist_id
)
SELECT artist_id,
  row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id)::INT AS rank,
  similar_artist_id, similarity, listeners_shared
FROM ranked
QUALIFY rank <= 10
