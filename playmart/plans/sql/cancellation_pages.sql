-- Pages seen in the sessions in which users cancelled.
WITH events AS (
  SELECT * FROM activity_log
  WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND page IS NOT NULL
), cancelling AS (
  SELECT DISTINCT userId, sessionId FROM events WHERE page = 'Cancellation Confirmation'
)
SELECT page, count(*) AS events, count(DISTINCT userId) AS users
FROM events e
WHERE EXISTS (SELECT 1 FROM cancelling c WHERE c.userId = e.userId AND c.sessionId = e.sessionId)
GROUP BY page
