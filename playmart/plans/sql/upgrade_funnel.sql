WITH events AS (
    SELECT userId, ts, page, level, make_timestamp(ts * 1000) AS instant
    FROM activity_log WHERE userId IS NOT NULL AND ts IS NOT NULL
), visits AS (
    SELECT userId, CAST(isoyear(instant) AS INTEGER) AS iso_year, CAST(week(instant) AS INTEGER) AS week, min(ts) AS visit
    FROM events WHERE page = 'Upgrade' AND level = 'free' GROUP BY ALL
), credited AS (
    SELECT e.userId, e.page, (SELECT max(visit) FROM visits v WHERE v.userId = e.userId AND v.visit < e.ts) AS visit
    FROM events e WHERE page = 'Submit Upgrade' OR (page = 'NextSong' AND level = 'paid')
)
SELECT iso_year, week, count(*) AS visitors,
    count(*) FILTER (EXISTS (SELECT 1 FROM credited c WHERE c.userId = v.userId AND c.visit = v.visit AND page = 'Submit Upgrade')) AS submitted,
    count(*) FILTER (EXISTS (SELECT 1 FROM credited c WHERE c.userId = v.userId AND c.visit = v.visit AND page = 'NextSong')) AS played_paid
FROM visits v GROUP BY iso_year, week
