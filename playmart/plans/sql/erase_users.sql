-- Rows of cancelled users, and all others, in each table with user data.
WITH gone AS (
  SELECT DISTINCT userId AS id FROM activity_log WHERE page = 'Cancellation Confirmation' AND userId <> ''
), ids AS (
  SELECT 'activity_log' AS table_name, userId AS id FROM activity_log
  UNION ALL SELECT 'users', user_id FROM wh_users
  UNION ALL SELECT 'songplays', user_id FROM wh_songplays
)
SELECT table_name, count(gone.id) AS rows_removed, count(*) - count(gone.id) AS rows_kept
FROM ids LEFT JOIN gone ON ids.id = gone.id GROUP BY table_name
