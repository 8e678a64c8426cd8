-- Weekly cohorts of new listeners and how many play in each later week.
WITH active AS (
  SELECT DISTINCT user_id,
         CAST(date_trunc('week', CAST(timezone('UTC', start_time) AS DATE)) AS DATE) AS week
  FROM wh_songplays
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL
), cohorts AS (
  SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
), per_week AS (
  SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a.week) / 7 AS INTEGER) AS weeks_after,
         count(*) AS active_users
  FROM active a JOIN cohorts c USING (user_id)
  GROUP BY ALL
)
SELECT p.cohort_week, p.weeks_after, p.active_users, s.cohort_users,
       p.active_users / s.cohort_users AS retention
FROM per_week p JOIN sizes s USING (cohort_week)
