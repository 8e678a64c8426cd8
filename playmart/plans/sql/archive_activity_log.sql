-- Distinct events of the log per UTC day, and how many further deliveries of them there were.
WITH delivered AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_day, count(*) AS copies
  FROM activity_log AS l
  GROUP BY l.ts, l
)
SELECT event_day, count(*) AS event_count, CAST(sum(copies - 1) AS BIGINT) AS repeat_count
FROM delivered
GROUP BY event_day
