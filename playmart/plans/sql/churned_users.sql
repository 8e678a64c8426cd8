-- Users whose last play is more than 30 days before the fact's last play.
WITH facts AS (
  SELECT * FROM wh_songplays WHERE user_id IS NOT NULL AND start_time IS NOT NULL
), latest AS (
  SELECT user_id, start_time AS last_play, level,
         row_number() OVER (PARTITION BY user_id ORDER BY start_time DESC, songplay_id DESC) AS rn
  FROM facts
)
SELECT user_id, timezone('UTC', last_play) AS last_play, level,
       CAST(date_diff('day', CAST(timezone('UTC', last_play) AS DATE),
                      CAST(timezone('UTC', (SELECT max(start_time) FROM facts)) AS DATE)) AS INTEGER)
         AS days_inactive
FROM latest
WHERE rn = 1
  AND date_diff('day', CAST(timezone('UTC', last_play) AS DATE),
                CAST(timezone('UTC', (SELECT max(start_time) FROM facts)) AS DATE)) > 30
