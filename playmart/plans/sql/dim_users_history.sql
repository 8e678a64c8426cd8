-- Periods of unchanged attributes per user, from the plays of the log.
WITH ranked AS (
  SELECT userId, ts, firstName, lastName, gender, level,
         row_number() OVER (
           PARTITION BY userId, ts
           ORDER BY sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, firstName DESC NULLS LAST,
                    lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS place
  FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL
), states AS (
  SELECT *, concat_ws('|', coalesce('=' || firstName, '-'), coalesce('=' || lastName, '-'),
                      coalesce('=' || gender, '-'), coalesce('=' || level, '-')) AS state
  FROM ranked WHERE place = 1
), changes AS (
  SELECT * FROM states
  QUALIFY lag(state) OVER (PARTITION BY userId ORDER BY ts) IS DISTINCT FROM state
)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL AS is_current
FROM changes
