-- Each paying listener's fee of 1.0 per UTC month, divided by paid plays of each artist.
WITH counts AS (
  SELECT CAST(year(timezone('UTC', start_time)) AS INTEGER) AS year,
         CAST(month(timezone('UTC', start_time)) AS INTEGER) AS month,
         user_id, artist_id, count(*) AS plays
  FROM wh_songplays
  WHERE level = 'paid' AND user_id IS NOT NULL AND artist_id IS NOT NULL AND start_time IS NOT NULL
  GROUP BY ALL
), shares AS (
  SELECT *, plays / sum(plays) OVER (PARTITION BY year, month, user_id) AS share FROM counts
)
SELECT year, month, artist_id, sum(share) AS payout, count(*) AS listeners, CAST(sum(plays) AS BIGINT) AS play_count
FROM shares
GROUP BY year, month, artist_id
